"""Training-data preparation: deduplication, mixing, filters, extraction, tokenization and chat traces."""
