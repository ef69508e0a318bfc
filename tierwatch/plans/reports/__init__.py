"""Analyst reports, dashboard and BI datasets, and the batch run that publishes them."""
