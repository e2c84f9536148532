"""Byte-level BPE vocabularies and vectorized pair merging over batches of slices."""

from __future__ import annotations

import base64
import heapq
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd

from tidegate.llm.arrays import sizes_to_offsets, concat_ranges
from tidegate.llm.texts import Texts

ID_DTYPE = np.dtype("<u4")
ID_BYTES = ID_DTYPE.itemsize
_LOW_32_BITS_MASK = (1 << 32) - 1
_NO_MERGE = np.iinfo(np.int64).max
# Matrix-based merging is quadratic in slice length, so longer slices use a heap.
_MAX_MATRIX_SLICE_LENGTH = 96
# Bytes that map to their own code point in a tokenizer file. The rest map to U+0100 onwards, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token bytes by id, and merge rules as ``(left id, right id, rank, merged id)``. The lowest rank merges first."""

    tokens: list[bytes]
    merges: np.ndarray
    # Whether a slice that exactly matches a token is encoded as that token, even if no merge sequence produces it.
    prefers_whole_slices: bool

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which any two tokens merge if their concatenation has a rank."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ids[token[:split]], ids[token[split:]], rank, rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        return cls(
            _order_tokens_by_id(ids), np.array(merges, np.int64).reshape(-1, 4), True
        )

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format. Special tokens in the input are treated as plain text."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not (
            pre_tokenizer.get("add_prefix_space") or config["normalizer"]
        )
        if (model["type"], pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        remapped_bytes = [value for value in range(256) if value not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        tokens = _order_tokens_by_id(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in ids.items()
            }
        )
        return cls(
            tokens,
            np.array(merges, np.int64).reshape(-1, 4),
            bool(model.get("ignore_merges")),
        )

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.array([len(token) for token in self.tokens], ID_DTYPE)

    def merge(self, slices: Texts) -> Texts:
        """Encode each slice's bytes as packed token ids by repeatedly merging the leftmost lowest-rank pair."""
        starts, sizes = slices.offsets[:-1], slices.sizes
        # Each slice's merged ids are written in place, at the start of its byte range.
        ids = self._byte_ids[slices.data]
        counts = sizes.copy()
        for row in np.flatnonzero(sizes > _MAX_MATRIX_SLICE_LENGTH):
            merged = self._merge_by_heap(
                ids[starts[row] : starts[row] + sizes[row]].tolist()
            )
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )

        # Merge one pair in all slices of n symbols, then batch them with those of n - 1. A sentinel id pads both ends.
        max_size = sizes.max(initial=0, where=sizes <= _MAX_MATRIX_SLICE_LENGTH)
        rows = np.zeros(0, int)
        symbols = np.zeros((0, max_size + 2), int)
        candidates = np.zeros((0, max_size + 1), int)
        for size in range(max_size, 0, -1):
            new_rows = np.flatnonzero(sizes == size)
            unmerged = np.full((len(new_rows), size + 2), len(self.tokens))
            unmerged[:, 1:-1] = ids[starts[new_rows, None] + np.arange(size)]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, unmerged])
            candidates = np.concatenate(
                [candidates, self._offers(unmerged[:, :-1], unmerged[:, 1:])]
            )
            positions = candidates.argmin(axis=1)
            done = candidates[np.arange(len(rows)), positions] == _NO_MERGE
            ids[starts[rows[done], None] + np.arange(size)], counts[rows[done]] = (
                symbols[done, 1:-1],
                size,
            )
            rows, (symbols, candidates) = rows[~done], self._merge_at(
                symbols[~done], candidates[~done], positions[~done]
            )
        return Texts(
            ids[concat_ranges(starts, counts)].view(np.uint8),
            ID_BYTES * sizes_to_offsets(counts),
        )

    def _merge_at(
        self, symbols: np.ndarray, candidates: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(positions))
        merged = candidates[rows, positions] & _LOW_32_BITS_MASK
        is_before_merge = np.arange(candidates.shape[1]) < positions[:, None]
        symbols = np.where(is_before_merge, symbols[:, :-1], symbols[:, 1:])
        candidates = np.where(
            is_before_merge[:, :-1], candidates[:, :-1], candidates[:, 1:]
        )
        symbols[rows, positions] = merged
        candidates[rows, positions - 1] = self._offers(
            symbols[rows, positions - 1], merged
        )
        candidates[rows, positions] = self._offers(merged, symbols[rows, positions + 1])
        return symbols, candidates

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        sentinel = len(self.tokens)
        merges_by_pair = self._offers_by_pair
        heap = []
        ids = [sentinel, *ids, sentinel]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_candidate(pos: int) -> int | None:
            return merges_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (candidate := get_candidate(pos)) is not None:
                heapq.heappush(heap, candidate << 32 | pos)

        for pos in range(1, len(ids) - 2):
            push_candidate(pos)
        while heap:
            candidate, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_candidate(pos) == candidate:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = candidate & _LOW_32_BITS_MASK, sentinel
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id != sentinel]

    def _offers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge, packed with the rank in the high 32 bits and the merged id in the low 32 bits."""
        table = self._offer_table
        indices = table.index.get_indexer((left << 32 | right).ravel())
        return table.to_numpy()[indices].reshape(left.shape)

    @cached_property
    def _offer_table(self) -> pd.Series:
        """Packed merges indexed by packed pair. The last entry is the fallback for pairs with no merge rule."""
        left, right, rank, merged = self.merges.T
        return pd.Series(
            np.append(rank << 32 | merged, _NO_MERGE), np.append(left << 32 | right, -1)
        )

    @cached_property
    def _offers_by_pair(self) -> dict[int, int]:
        return self._offer_table.to_dict()

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        ids = {
            token[0]: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        return np.array([ids[value] for value in range(256)], ID_DTYPE)


def _order_tokens_by_id(ids: dict[bytes, int]) -> list[bytes]:
    tokens = {token_id: token for token, token_id in ids.items()}
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
