"""Table and stream readers, and idempotent sinks."""
