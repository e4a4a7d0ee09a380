"""Data sources: stored tables, paginated API responses and landed JSON Lines files."""
