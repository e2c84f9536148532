"""Vacuum and compaction jobs that limit partition and file counts without changing the rows visible to readers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import zip_longest

from tidegate.functions.instants import require_timezone
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.versions import version_name
from tidegate.sources.warehouse import Warehouse

DEFAULT_GRACE = timedelta(days=1)


def vacuum_versions(
    warehouse: Warehouse, now: datetime, grace_period: timedelta = DEFAULT_GRACE
) -> int:
    """Drop stored versions that neither staging nor prod references, and return the number dropped.

    A version is retained until both it and its successor are older than ``grace_period``, which must exceed the
    runtime of any job or reader.
    """
    cutoff = version_name(require_timezone(now) - grace_period)
    store = warehouse.staging.ensure().store
    versions = sorted(store.directories())
    # List staging first: a version being published is added to prod before it is removed from staging.
    referenced = {
        *warehouse.staging.directories(),
        *warehouse.prod.ensure().directories(),
    }
    expired = [
        (window, version)
        for (window, version), (next_window, next_version) in zip_longest(
            versions, versions[1:], fillvalue=("", "")
        )
        if (window, version) not in referenced
        and (next_version if next_window == window else version) < cutoff
    ]
    store.drop_directories(expired)
    return len(expired)


def compact_tables(
    tables: Iterable[SegmentedTable], max_batch_id: float = math.inf
) -> dict[str, set[str]]:
    """Compact tables appended to by streams or merges, and return the rewritten partitions keyed by table name.

    While the stream is running, pass its last committed micro-batch as ``max_batch_id``. Segments that an interrupted
    write completed but did not register in the catalog are registered first, so they are dropped once superseded.
    """
    return {
        table.name: table.ensure().recover_partitions().compact(max_batch_id)
        for table in tables
    }
