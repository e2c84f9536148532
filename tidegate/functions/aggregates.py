"""Aggregate functions for pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_where(condition: Column, weight: Column | str) -> Column:
    """Sum ``weight`` over the rows matching ``condition`` (a weighted ``count_if``); 0 if none of the rows match."""
    return F.sum(
        when(condition, col(weight) if isinstance(weight, str) else weight).otherwise(0)
    )
