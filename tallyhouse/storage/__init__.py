"""Parquet table writers that let any job be safely interrupted and rerun."""
