"""End-to-end jobs that orchestrate ingestion, data quality checks, marts and reports."""
