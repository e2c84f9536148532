"""Write-audit-publish for batched JSON events, on PySpark.

Raw envelopes are validated in 10-minute windows. Valid rows are staged, invalid rows are quarantined, and a window is
published once it passes an audit. Each window maps to one partition of each table, so every job is safe to rerun.
"""

__version__ = "0.1.0"
