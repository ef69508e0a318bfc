"""Supplier risk scoring, score explanations and scoring variants."""
