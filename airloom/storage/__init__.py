"""Tables with idempotent writes, so interrupted jobs can rerun without data loss or duplicates."""
