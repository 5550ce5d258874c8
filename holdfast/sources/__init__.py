"""Read tables, CSV files and report documents, and publish outputs."""
