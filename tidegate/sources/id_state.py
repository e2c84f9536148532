"""The high-water mark of the event id sequence, persisted between loads."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from tidegate import schemas
from tidegate.sources.layouts import Layout
from tidegate.sources.tables import AppendOnlyTable, Table

_HIGH_WATER_MARK_LAYOUT = Layout(
    schemas.schema(
        raw_table=schemas.TEXT, last_id=schemas.LONG, saved_at=schemas.INSTANT
    ),
    "raw_table",
)


class IdState:
    """The last id allocated for a raw table, stored in the ``id_state`` table of the same database.

    High-water marks are append-only and reads take the maximum, so an interrupted write cannot lose the state.
    """

    def __init__(self, raw: Table) -> None:
        self._marks = AppendOnlyTable(
            raw.spark, f"{raw.database}.id_state", _HIGH_WATER_MARK_LAYOUT
        )
        self._raw_table = raw.name.lower()

    def read(self) -> int:
        """Return the highest saved id, or 0 before the first load."""
        (last_id,) = (
            self._marks.ensure().read([self._raw_table]).agg(F.max("last_id")).first()
        )
        return last_id or 0

    def save(self, last_id: int) -> None:
        """Record that all ids up to ``last_id`` are allocated. The high-water mark never decreases."""
        high_water_mark = self._marks.spark.range(1, numPartitions=1).select(
            lit(self._raw_table).alias("raw_table"),
            lit(last_id).cast("bigint").alias("last_id"),
            current_timestamp().alias("saved_at"),
        )
        self._marks.ensure().append(high_water_mark, clustered=True)
