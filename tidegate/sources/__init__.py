"""Data sources and sinks: catalog tables, Parquet snapshots and the id sequence state."""
