"""Read-only reports on the raw, staging, quarantine, statistics and published tables."""
