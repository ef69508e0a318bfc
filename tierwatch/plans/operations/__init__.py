"""Analyses of source system data: order lines, incident reports and audits."""
