"""Reports on event ids, which should be unique and contiguous.

Each report first projects the envelopes to a few columns and aggregates them map-side, so an id or batch that
dominates the table does not skew any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    shiftright,
    struct,
    unhex,
    when,
)

from tidegate import schemas
from tidegate.operators.bloom import apply_bloom_filter
from tidegate.operators.components import find_connected_components
from tidegate.operators.envelopes import digest
from tidegate.operators.groups import attach
from tidegate.operators.numbering import number_rows
from tidegate.operators.payloads import identified, with_field
from tidegate.operators.routing import select_valid_events
from tidegate.session import checkpoint_rows

_ID_BLOCK_BITS = 16


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return ids that appear in multiple rows. ``kind`` distinguishes conflicting events, resends and retries.

    Duplicates are found by counting ids first, so only their rows are hashed and profiled.
    """
    duplicate_ids = checkpoint_rows(
        identified(raw).groupBy("id").count().filter("count > 1").select("id")
    )
    # The stored hash may be wrong, so recompute it to compare payloads.
    versions = (
        apply_bloom_filter(identified(raw), duplicate_ids, "id")
        .groupBy("id", "batch_id", unhex(digest("data")).alias("payload"))
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    payload_count = count_distinct("payload")
    batch_count = count_distinct("batch_id")
    return (
        attach(versions, duplicate_ids, ["id"])
        .groupBy("id")
        .agg(
            F.sum("copies").alias("occurrences"),
            payload_count.alias("distinct_payloads"),
            batch_count.alias("batches"),
            when(payload_count > 1, "conflict")
            .when(batch_count > 1, "resent")
            .otherwise("retry")
            .alias("kind"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Return the earliest valid event for each id, with the number of valid duplicates dropped."""
    earliest = F.min(
        struct(
            "source_loaded_at",
            "batch_id",
            "hashed_json",
            "event_type",
            "event_ts",
            "message",
        )
    )
    return (
        select_valid_events(raw)
        .groupBy("id")
        .agg(earliest.alias("earliest"), (count("*") - 1).alias("dropped_rows"))
        .select("id", "earliest.*", "dropped_rows")
        .select(*schemas.EVENT.names, "dropped_rows")
    )


def find_sequence_gaps(raw: DataFrame) -> DataFrame:
    """Return the gaps in the id sequence, with the batches before and after each gap.

    Ids are first collapsed into contiguous ranges within blocks of 65,536, so only the ranges need a global sort.
    """
    distinct_ids = (
        identified(raw).groupBy("id").agg(F.min("batch_id").alias("batch_id"))
    )
    ids_with_block = distinct_ids.withColumn("block", shiftright("id", _ID_BLOCK_BITS))
    offset = col("id").bitwiseAND((1 << _ID_BLOCK_BITS) - 1)
    id_and_batch = struct("id", "batch_id")
    id_ranges = (
        ids_with_block.withColumn(
            "run", offset - row_number().over(Window.partitionBy("block").orderBy("id"))
        )
        .groupBy("block", "run")
        .agg(F.min(id_and_batch).alias("first"), F.max(id_and_batch).alias("last"))
    )
    ordered_ranges = number_rows(
        id_ranges.select("first", "last"), ["first"], "place"
    ).rows
    before = ordered_ranges.select(
        (col("place") + 1).alias("place"), col("last").alias("before")
    )
    after = ordered_ranges.select("place", col("first").alias("after"))
    gaps = before.join(after, "place").select(
        (col("before.id") + 1).alias("gap_start"),
        (col("after.id") - 1).alias("gap_end"),
        col("before.batch_id").alias("batch_before"),
        col("after.batch_id").alias("batch_after"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end"))


def reused_ids(raw: DataFrame) -> DataFrame:
    """Return the batches that reuse ids from an earlier batch. An id's owner is the earliest batch containing it."""
    id_batches = checkpoint_rows(
        identified(raw)
        .groupBy("id", "batch_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    batches = id_batches.groupBy("batch_id").agg(
        F.min("loaded_at").alias("began"), count("*").alias("distinct_ids")
    )
    shared_ids = id_batches.groupBy("id").count().filter(col("count") > 1).select("id")
    collisions = checkpoint_rows(
        attach(
            attach(id_batches.drop("loaded_at"), shared_ids, ["id"]),
            batches,
            ["batch_id"],
        )
    )
    owners = collisions.groupBy("id").agg(
        F.min(struct("began", "batch_id"))["batch_id"].alias("owner")
    )
    return (
        attach(collisions, owners, ["id"])
        .filter(col("batch_id") != col("owner"))
        .groupBy("batch_id", "distinct_ids")
        .agg(
            count("*").alias("reused_ids"),
            F.min("id").alias("min_reused_id"),
            F.max("id").alias("max_reused_id"),
            count_distinct("owner").alias("owners"),
        )
    )


def find_collision_groups(raw: DataFrame) -> DataFrame:
    """Group batches into connected components, where batches that share an id are connected.

    Batches containing an id are linked to its anchor (the smallest ``batch_id``) rather than pairwise, so an id in n
    batches produces n edges. Each id is counted only for its anchor, and therefore once per group.
    """
    id_batches = checkpoint_rows(
        with_field(raw, "id").select("id", "batch_id").distinct()
    )
    anchors = (
        id_batches.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("batch_id").alias("anchor"), count("*").alias("holders"))
    )
    edges = attach(id_batches, anchors.filter(col("holders") > 1), ["id"])
    components = find_connected_components(
        edges, "batch_id", "anchor"
    ).withColumnRenamed("node", "batch_id")
    anchor_id_counts = anchors.groupBy(col("anchor").alias("batch_id")).agg(
        count("*").alias("ids")
    )
    members = checkpoint_rows(
        id_batches.select("batch_id")
        .distinct()
        .join(components, "batch_id", "left")
        .join(anchor_id_counts, "batch_id", "left")
        .select(
            "batch_id",
            coalesce("root", "batch_id").alias("group_id"),
            coalesce("ids", lit(0)).alias("ids"),
        )
    )
    totals = members.groupBy("group_id").agg(
        count("*").alias("group_batches"), F.sum("ids").alias("group_ids")
    )
    return attach(members, totals, ["group_id"]).select(
        "batch_id", "group_id", "group_batches", "group_ids"
    )
