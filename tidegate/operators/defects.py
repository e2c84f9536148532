"""Inject exact counts of known producer defects into clean events to test validation and audits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    inline,
    is_variant_null,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tidegate.contract import EVENT_CONTRACT
from tidegate.functions.json_text import json_object
from tidegate.functions.plain_records import get_plain_extra_keys
from tidegate.operators.envelopes import event_json_fields
from tidegate.operators.groups import collect_as_literals
from tidegate.operators.numbering import MAX_ID
from tidegate.operators.payloads import (
    decode_field,
    evaluate_once,
    is_object,
    extract_members,
    get_member,
    split_or_parse,
)
from tidegate.operators.sampling import draw, compute_sample_cutoffs

# Defect names as used in load requests, and the maximum user_id that extra_user_id injects.
DEFECTS = (
    "null_message",
    "duplicate_id",
    "extra_user_id",
    "missing_event_ts",
    "rename_event_type",
)
MAX_USER_ID = 10_000_000


def validate_defect_names(defects: Iterable[str]) -> None:
    """Raise ValueError for unknown defect names, which would otherwise be silently ignored."""
    if unknown := set(defects) - set(DEFECTS):
        raise ValueError(f"unknown defects: {sorted(unknown)}")


def parse_defect_count(text: Column) -> Column:
    """Parse a defect count from a load request: digits, ``ALL`` (case-insensitive), or null for zero.

    Any other input returns null. ``ALL``, like any count above the run's row count, selects every row.
    """
    max_count = lit(MAX_ID)
    return (
        when(text.isNull(), 0)
        .when(text.rlike(r"\A[0-9]+\z"), coalesce(text.try_cast("bigint"), max_count))
        .when(text.rlike(r"(?i)\Aall\z"), max_count)
    )


def with_defect_flags(envelopes: DataFrame) -> DataFrame:
    """Add the integer ``id``, if present, and a non-null flag for each row-level defect.

    An extra key is the only defect a plain record can have, so only the other rows go through the JSON parser.
    """
    record_parts = col("pieces")
    has_plain_user_id = array_contains(
        get_plain_extra_keys(record_parts, EVENT_CONTRACT), "user_id"
    )
    new_columns = {
        "id": decode_field(EVENT_CONTRACT, "id"),
        "not_object": record_parts.isNull() & ~is_object(),
        "null_message": is_variant_null(get_member("message")),
        "missing_event_ts": is_object() & get_member("event_ts").isNull(),
        "missing_event_type": is_object() & get_member("event_type").isNull(),
        "renamed_event_type": get_member("event_type").isNull()
        & get_member("type").isNotNull(),
        "extra_user_id": has_plain_user_id | get_member("user_id").isNotNull(),
    }
    extracted_df = extract_members(split_or_parse(envelopes, EVENT_CONTRACT), ["id"])
    return evaluate_once(extracted_df, **new_columns).select(
        *envelopes.columns, *new_columns
    )


def serialize_with_defects(
    events: DataFrame, counts: Mapping[str, Column | int], seed: int
) -> DataFrame:
    """Serialize one run's events to JSON in ``data``, injecting each defect into exactly the requested number of rows.

    Ids must be unique. ``counts`` maps each requested defect to a number or an aggregate expression over the events.
    """
    validate_defect_names(counts)
    count_cols = [
        lit(counts.get(defect, 0)).cast("bigint").alias(defect) for defect in DEFECTS
    ]
    run_stats = collect_as_literals(
        events.agg(
            count("*").alias("run_rows"), F.min("id").alias("first_key"), *count_cols
        )
    )
    masks = DefectMasks("id", seed)
    cutoffs = collect_as_literals(
        masks.cutoffs(events.select("id").withColumns(run_stats), run=[])
    )
    with_cutoffs_df = events.withColumns(
        {"first_key": run_stats["first_key"], **cutoffs}
    )
    return with_cutoffs_df.select(
        *events.columns, masks.payload(first_id="first_key").alias("data")
    )


@dataclass(frozen=True)
class DefectMasks:
    """Assigns defects to the rows of each run by sampling on a ``bigint`` key that is unique within the run.

    The masks are independent, so a row may get several defects. The row with a run's smallest key, ``first_key``,
    keeps its id because that is the id that ``duplicate_id`` copies.
    """

    key: str
    seed: int

    def cutoffs(self, keys_df: DataFrame, run: Sequence[str]) -> DataFrame:
        """Return at most one row per run, with the inclusive sampling cutoff for each defect.

        Each row of ``keys_df`` must have its run's ``run_rows`` and ``first_key``, and a column named after each defect
        with the requested count.
        """

        def build_candidate(defect: str) -> Column:
            population = col("run_rows") - int(defect == "duplicate_id")
            return struct(
                lit(defect).alias("defect"),
                self._draw(defect).alias("draw"),
                population.alias("population"),
                least(defect, population).alias("quota"),
            )

        candidates = keys_df.select(*run, inline(array(*map(build_candidate, DEFECTS))))
        cutoff_cols = [
            F.max(when(col("defect") == defect, col("cutoff"))).alias(
                f"{defect}_cutoff"
            )
            for defect in DEFECTS
        ]
        return (
            compute_sample_cutoffs(candidates, [*run, "defect"])
            .groupBy(*run)
            .agg(*cutoff_cols)
        )

    def payload(self, first_id: str) -> Column:
        """Build the event's JSON with defects. Rows need their run's ``first_key``, first id and :meth:`cutoffs`."""
        has_defect = {
            defect: self._draw(defect) <= col(f"{defect}_cutoff") for defect in DEFECTS
        }
        fields = event_json_fields()
        user_id = pmod(draw(self.key, self.seed, "user_id"), lit(MAX_USER_ID)) + 1
        return json_object(
            {
                "id": when(
                    has_defect["duplicate_id"], col(first_id).cast("string")
                ).otherwise(fields["id"]),
                "event_type": when(has_defect["rename_event_type"], None).otherwise(
                    fields["event_type"]
                ),
                "event_ts": when(has_defect["missing_event_ts"], None).otherwise(
                    fields["event_ts"]
                ),
                "message": when(has_defect["null_message"], "null").otherwise(
                    fields["message"]
                ),
                "type": when(has_defect["rename_event_type"], fields["event_type"]),
                "user_id": when(has_defect["extra_user_id"], user_id.cast("string")),
            }
        )

    def _draw(self, defect: str) -> Column:
        """Return the row's pseudorandom sampling value for a defect, or null if the row is ineligible."""
        random_value = draw(self.key, self.seed, defect)
        return (
            when(col(self.key) != col("first_key"), random_value)
            if defect == "duplicate_id"
            else random_value
        )
