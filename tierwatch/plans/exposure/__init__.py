"""Exposure analysis: spend and supply concentration, and outage impact."""
