"""Data quality: pre-load validation, post-load data contracts and monitoring."""
