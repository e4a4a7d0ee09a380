"""Data marts: persisted fact, dimension and history tables used for reporting."""
