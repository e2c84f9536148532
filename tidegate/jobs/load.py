"""Producer load job: assign ids to pending records, wrap them in hashed envelopes and append them to the raw table."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, shiftright

from tidegate import schemas
from tidegate.functions.instants import format_iso_timestamp
from tidegate.operators.defects import (
    DEFECTS,
    DefectMasks,
    parse_defect_count,
    validate_defect_names,
)
from tidegate.operators.envelopes import build_envelopes, serialize
from tidegate.operators.groups import attach
from tidegate.operators.numbering import Reservation, number_in_blocks, reserve_numbers
from tidegate.sources import layouts
from tidegate.sources.id_state import IdState
from tidegate.sources.raw import (
    DEFAULT_CHUNK_ROWS,
    append_envelopes,
    validate_chunk_size,
)
from tidegate.sources.tables import AppendOnlyTable

logger = logging.getLogger(__name__)

# Batches are joined and numbered in blocks of 2^14 record numbers, to distribute a large batch across many tasks.
_BLOCK_BITS = 14
# Each block is a row of about 200 bytes, which caps the broadcast near 20 MB. Above this, a shuffle join is used.
_MOST_BROADCAST_BLOCKS = 100_000


class LoadReport(NamedTuple):
    """The row count and id range of a load. For an empty load, ``last_id`` is ``first_id - 1``."""

    rows_written: int
    first_id: int
    last_id: int


def validate_defect_counts(requests: DataFrame) -> DataFrame:
    """Parse each request's defect counts and add an ``accepted`` flag that is true if all five are valid."""
    parsed_df = requests.withColumns(
        {defect: parse_defect_count(col(defect)) for defect in DEFECTS}
    )
    return parsed_df.withColumn(
        "accepted", least(*[col(defect).isNotNull() for defect in DEFECTS])
    )


class Loader:
    """Loads producer runs into the raw table ``target``, given as ``database.table``.

    Ids continue from the saved state without gaps, in order of ``run_ts``, ``batch_id`` and ``record_no``. The state is
    saved only after all rows are written. A load that is repeated after a stop thus takes the same ids and writes the
    same envelopes, which consumers know as retry copies. Run one load per table at a time.
    """

    def __init__(
        self, spark: SparkSession, target: str, chunk_rows: int = DEFAULT_CHUNK_ROWS
    ) -> None:
        validate_chunk_size(chunk_rows)
        self.table = AppendOnlyTable(spark, target, layouts.RAW)
        self.state = IdState(self.table)
        self._chunk_rows = chunk_rows

    def load(self, requests: DataFrame, records: DataFrame) -> LoadReport:
        """Load records with a matching request as clean events, ignoring defect counts."""
        reservation = self._reserve_ids(requests.select("batch_id", "run_ts"), records)
        return self._commit(
            serialize(_build_events(records, reservation)), reservation.numbers
        )

    def load_with_defects(
        self, requests: DataFrame, records: DataFrame, seed: int
    ) -> LoadReport:
        """Load the records of accepted requests, injecting exactly the requested defects into each batch."""
        reservation = self._reserve_ids(
            validate_defect_counts(requests).filter("accepted").drop("accepted"),
            records,
        )
        batches_df = reservation.blocks.groupBy("batch_id").agg(
            F.sum("records").alias("run_rows"),
            F.min("first_record").alias("first_key"),
            (F.min("offset") + 1).alias("first_id"),
        )
        masks = DefectMasks("record_no", seed)
        keys_df = _join_blocks(
            records.select("batch_id", "record_no"),
            _add_to_blocks(reservation, batches_df),
        )
        cutoffs_df = masks.cutoffs(keys_df, run=["batch_id", "first_key", "first_id"])
        events_df = _build_events(records, _add_to_blocks(reservation, cutoffs_df))
        return self._commit(
            events_df.withColumn("data", masks.payload("first_id")), reservation.numbers
        )

    def load_run(
        self, records: DataFrame, seed: int = 0, **defects: int | str
    ) -> tuple[str, LoadReport]:
        """Load ``records`` as a new batch with the current timestamp, and return its id and load report.

        ``records`` must have ``record_no``, ``event_type`` and ``message`` columns. Each value in ``defects`` is a row
        count or ``"ALL"``.
        """
        validate_defect_names(defects)
        batch_id = uuid4().hex
        batch_metadata = {"batch_id": lit(batch_id), "run_ts": lit(datetime.now(UTC))}
        defect_counts = {defect: lit(str(defects.get(defect, 0))) for defect in DEFECTS}
        request_df = (
            self.table.spark.range(1, numPartitions=1)
            .withColumns(batch_metadata | defect_counts)
            .drop("id")
        )
        batch_df = records.withColumn("batch_id", batch_metadata["batch_id"])
        if not defects:
            return batch_id, self.load(request_df, batch_df)
        if not validate_defect_counts(request_df).first().accepted:
            raise ValueError(
                f"a defect count is a number of rows or ALL, got {defects}"
            )
        return batch_id, self.load_with_defects(request_df, batch_df, seed)

    def _reserve_ids(self, requests: DataFrame, records: DataFrame) -> Reservation:
        """Allocate the next ids to blocks of requested records. Each block includes its request's columns."""
        blocks_df = records.groupBy("batch_id", _block_column()).agg(
            count("*").alias("records"), F.min("record_no").alias("first_record")
        )
        requested_df = blocks_df.join(requests, "batch_id")
        return reserve_numbers(
            requested_df,
            ["run_ts", "batch_id", "block"],
            "records",
            after=self.state.read(),
        )

    def _commit(self, payloads_df: DataFrame, ids: range) -> LoadReport:
        # Id assignment leaves the rows in the table's sort order, so the write needs no additional shuffle.
        rows_written = append_envelopes(
            self.table, build_envelopes(payloads_df), self._chunk_rows, clustered=True
        )
        if rows_written != len(ids):
            raise RuntimeError(
                f"the records changed during the load: {len(ids)} ids reserved, {rows_written} rows written"
            )
        report = LoadReport(rows_written, ids.start, ids.stop - 1)
        self.state.save(report.last_id)
        logger.info("loaded %s: %s", self.table.name, report)
        return report


def _block_column() -> Column:
    return shiftright("record_no", _BLOCK_BITS).alias("block")


def _add_to_blocks(reservation: Reservation, per_batch_df: DataFrame) -> Reservation:
    return reservation._replace(
        blocks=attach(reservation.blocks, per_batch_df, ["batch_id"], "left")
    )


def _join_blocks(records: DataFrame, reserved: Reservation) -> DataFrame:
    """Join the requested records to their block metadata."""
    blocks_df = (
        broadcast(reserved.blocks)
        if reserved.block_count <= _MOST_BROADCAST_BLOCKS
        else reserved.blocks
    )
    return records.select("*", _block_column()).join(blocks_df, ["batch_id", "block"])


def _build_events(records: DataFrame, reserved: Reservation) -> DataFrame:
    """Assign each requested record its id and batch timestamp."""
    blocks_df = reserved.blocks.withColumn(
        "event_ts", format_iso_timestamp("run_ts")
    ).withColumnRenamed("run_ts", "loaded_at")
    joined_df = _join_blocks(
        records.select(*schemas.PENDING_RECORD.names),
        reserved._replace(blocks=blocks_df),
    )
    return number_in_blocks(joined_df, "record_no", "id", reserved.numbers)
