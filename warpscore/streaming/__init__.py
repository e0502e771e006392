"""Incremental hourly counters over landing files, exactly once across restarts."""
