"""Text batches backed by a single byte array, and helpers for processing Spark columns in that form."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tidegate.llm.arrays import split_by_budget

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """A batch of texts in which text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Texts:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    @property
    def first_bytes(self) -> np.ndarray:
        """The start offset of each non-empty text."""
        return self.offsets[:-1][self.sizes > 0]

    def before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Return the previous byte's value for each byte (lag), using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.first_bytes] = fill_value
        return shifted

    def after(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Return the next byte's value for each byte (lead), using ``fill_value`` at the end of each text."""
        shifted = np.roll(values, -1)
        shifted[self.first_bytes - 1] = fill_value
        return shifted

    def in_portions(self) -> Iterator[Texts]:
        """Split the batch into chunks of whole texts, small enough that the longest text bounds working memory."""
        return (self[rows] for rows in split_by_budget(self.sizes, CHUNK_BYTES))

    def to_arrow(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Convert the texts to an Arrow array of ``data_type``, either binary (the default) or string."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type or pa.binary(), len(self), buffers)


def clean_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[[Texts], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column in chunks, using an Arrow UDF."""

    @arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in Texts.of(batch).in_portions()]
        )

    return apply(column)
