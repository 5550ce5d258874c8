"""Dashboard tables built from the reports saved by previous runs."""
