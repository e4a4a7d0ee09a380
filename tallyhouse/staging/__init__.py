"""Staging models: raw loads cleaned, typed and deduplicated to one row per business key."""
