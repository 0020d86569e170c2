"""Idempotent batch jobs that connect sources, operators and the state store."""
