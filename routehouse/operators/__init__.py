"""Generic DataFrame operators: deduplication, histories, keys, bands and checks."""
