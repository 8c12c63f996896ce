"""Idempotent jobs that persist their results. A rerun overwrites the output or leaves it unchanged."""
