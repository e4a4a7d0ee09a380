"""Text corpus preparation for language model training: filtering, deduplication, search, tokenisation and packing."""
