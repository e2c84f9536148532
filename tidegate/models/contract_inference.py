"""Infer a record contract from raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    struct,
)

from tidegate.functions.aggregates import sum_where
from tidegate.functions.json_values import json_type
from tidegate.operators.payloads import is_object, parse_payloads
from tidegate.session import checkpoint_rows


def infer_fields(
    raw: DataFrame, required_threshold: float = 0.9, nullable_threshold: float = 0.1
) -> DataFrame:
    """Infer each top-level field's most common type, and whether it is required and nullable.

    Both flags use ratio thresholds, so that an occasional defect does not loosen the contract.
    """
    objects = parse_payloads(raw).filter(is_object())
    members = objects.select(
        posexplode_outer("members").alias("position", "field_name", "value")
    )
    # Also count each object once: at its first member, or at the null row that an empty object explodes to.
    type_counts = checkpoint_rows(
        members.groupBy("field_name", json_type(col("value")).alias("json_type")).agg(
            count("*").alias("rows"),
            count_if(coalesce("position", lit(0)) == 0).alias("objects"),
        )
    )
    row_count = col("rows")
    is_null = col("json_type") == "null"
    field_stats = (
        type_counts.filter(col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(
            F.min(
                struct(
                    is_null.alias("last_resort"),
                    (-row_count).alias("rank"),
                    "json_type",
                    row_count,
                )
            ).alias("usual"),
            F.sum(row_count).alias("present"),
            sum_where(is_null, row_count).alias("nulls"),
        )
    )
    return field_stats.select(
        "field_name",
        "usual.json_type",
        (col("present") / type_counts.agg(F.sum("objects")).scalar()).alias(
            "presence_ratio"
        ),
        (col("nulls") / col("present")).alias("null_ratio"),
        (col("usual.rows") / col("present")).alias("type_ratio"),
    ).withColumns(
        {
            "is_required": col("presence_ratio") >= required_threshold,
            "is_nullable": col("null_ratio") > nullable_threshold,
        }
    )
