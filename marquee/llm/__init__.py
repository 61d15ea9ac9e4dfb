"""Training-data operators: scans, fingerprints, deduplication, mixing, extraction, formatting and tokenization."""
