"""Intermediate model and report steps, for tracing a published metric to its source records."""
