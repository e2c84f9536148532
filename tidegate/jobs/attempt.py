"""Time a single attempt of the staging job and report its outcome as run statistics."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit

from tidegate import schemas
from tidegate.functions.windows import Windows, window_bounds
from tidegate.operators.run_state import FAILED, SUCCESS

_COUNT_COLUMNS = ("rows_read", "rows_written_staging", "rows_quarantined")
# The validation pass also reads payloads and writes staging files. Spark's error class identifies which step failed.
_STEP_BY_ERROR_CLASS = {
    "FAILED_READ_FILE": "read",
    "TASK_WRITE_FAILED": "staging_write",
}


class Attempt:
    """A single run over a set of windows. Tracks the elapsed time and, after an error, the failed step."""

    def __init__(
        self, spark: SparkSession, source_table: str, windows: Windows
    ) -> None:
        self._spark = spark
        self._source_table = source_table
        self._windows = windows
        self._started_at = datetime.now(UTC)
        self._started_clock = time.monotonic()
        self.failure = "unknown"

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record any exception from the block as ``<name>_failed`` and re-raise it."""
        try:
            yield
        except Exception as error:
            causes = [
                step
                for code, step in _STEP_BY_ERROR_CLASS.items()
                if name == "validation" and code in str(error)
            ]
            self.failure = f"{causes[0] if causes else name}_failed"
            raise

    def success_rows(self, counts_df: DataFrame, rows_read: int) -> DataFrame:
        """Build one row per window in ``counts_df``, prorating the elapsed time by its share of ``rows_read``."""
        return self._stamp(
            counts_df,
            SUCCESS,
            None,
            (col("rows_read") + 1) / (rows_read + len(self._windows)),
        )

    def failure_rows(self) -> DataFrame:
        """Build one row per window with the failed step. Counts are unreliable after a failure, so they are zero."""
        empty_metrics = {name: lit(0) for name in _COUNT_COLUMNS} | {
            "unexpected_columns": array()
        }
        metrics_df = self._windows.id_rows(self._spark).withColumns(empty_metrics)
        return self._stamp(
            metrics_df, FAILED, self.failure, lit(1 / len(self._windows))
        )

    def own_rows(self, statistics_df: DataFrame) -> DataFrame:
        """Filter the statistics for this attempt's windows to the rows it wrote."""
        return statistics_df.filter(col("run_started_at") == lit(self._started_at))

    def _stamp(
        self,
        metrics_df: DataFrame,
        status: str,
        error_message: str | None,
        latency_share: Column,
    ) -> DataFrame:
        run_metadata = {
            **window_bounds("job_run_id"),
            "source_table": lit(self._source_table),
            "run_started_at": lit(self._started_at),
            "run_completed_at": lit(datetime.now(UTC)),
            "latency_seconds": latency_share * (time.monotonic() - self._started_clock),
            "status": lit(status),
            "error_message": lit(error_message),
            "created_at": current_timestamp(),
        }
        return metrics_df.withColumns(run_metadata).to(schemas.RUN_STATISTICS)
