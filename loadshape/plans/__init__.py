"""Idempotent jobs that maintain stored tables. Each can be interrupted and rerun without losing or duplicating rows."""
