"""Readers and writers for events, the raw log, the catalog, cohorts and stored state."""
