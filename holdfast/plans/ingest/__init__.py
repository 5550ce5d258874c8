"""CSV ingestion: validate incoming files and load them into typed tables."""
