"""Job storage: shared working directories and idempotent writes to Parquet tables."""
