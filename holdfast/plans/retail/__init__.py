"""Retail analyses. There is no cancellation event, so churn is inferred from purchase inactivity in invoice lines."""
