"""Fixed-schema readers, typed ingest with quarantine, and CSV exchange files."""
