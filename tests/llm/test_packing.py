import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tidegate.llm import packing
from tidegate.llm.packing import assemble_sequences, pack_documents
from tidegate.llm.packing_plan import combinations, plan_slots, solve_repeat_counts
from tidegate.llm.vocabulary import Vocabulary, resolve_tokenizer_path

END = 1


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(resolve_tokenizer_path("byte_bpe_50k.json"))


def assert_packed(chunks, texts, window):
    """Assert that every token is in exactly one chunk and that sequence ids and offsets are contiguous.

    Return the number of tokens in each sequence.
    """
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    ids_by_row = [
        (doc_id, [*tokenizer.encode(text or "").ids, END]) for doc_id, text in texts
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in ids_by_row
        for token in enumerate(ids)
    )
    actual, seq_lengths = Counter(), defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (
            chunk.offset == seq_lengths[chunk.sequence_id]
            and chunk.length == len(ids) > 0
        )
        seq_lengths[chunk.sequence_id] += chunk.length
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
    assert actual == expected
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return list(seq_lengths.values())


def test_combinations_enumerates_all_exact_packings_up_to_max_depth():
    expected = {
        (a, b, 9 - a - b)
        for a in range(10)
        for b in range(a + 1)
        if 0 <= 9 - a - b <= b
    }
    assert sorted(combinations(9, 3)) == sorted(expected)


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    strategies = np.array(list(combinations(40, 3)))
    histogram = np.append(
        0, np.random.default_rng(seed).integers(0, 10 ** (seed + 1), 40)
    )
    repeats = solve_repeat_counts(strategies, histogram)
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=41)[1:] for strategy in strategies]
    )
    neg_gradient = (
        packing_matrix @ (histogram[1:] - repeats @ packing_matrix) / histogram.max()
    )
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 40
    assert neg_gradient.max() < 1e-6 and np.abs(neg_gradient[repeats > 0]).max() < 1e-6


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    histogram = np.zeros(11, int)
    histogram[[4, 3]] = 1000, 2000
    slots = plan_slots(histogram, depth=3, most_padding=10)
    assert [(slot.length, slot.count, slot.abreast) for slot in slots] == [
        (4, 1000, 1),
        (3, 2000, 2),
    ]


def test_plan_for_billions_of_chunks_has_few_slots_and_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 100_000
    slots = plan_slots(histogram, depth=3, most_padding=2048)
    num_sequences = max(
        slot.position // 2048 + slot.count // slot.abreast for slot in slots
    )
    assert sum(slot.count for slot in slots) == histogram.sum() and len(slots) < 30_000
    assert histogram @ np.arange(2049) / (num_sequences * 2048) > 0.99


@pytest.mark.parametrize("broadcast_ranks", [0, 1000])
def test_packs_edge_case_rows_without_losing_tokens(
    spark, vocabulary, monkeypatch, broadcast_ranks
):
    monkeypatch.setattr(packing, "MOST_BROADCAST_RANKS", broadcast_ranks)
    texts = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_prose(seed, random.Random(seed).randint(1, 50))
                    for seed in range(300)
                ),
            ]
        )
    ]
    texts += [
        (None, "no id"),
        (900, generate_prose(1)),
        (900, generate_prose(1)),
        (900, "same id"),
    ]
    docs = documents(spark, texts, length=1, ids=2, start=3, rank=4)
    seq_lengths = assert_packed(
        pack_documents(docs, vocabulary, END, window=64).collect(), texts, 64
    )
    assert sum(seq_lengths) / (64 * len(seq_lengths)) > 0.98


def test_splits_documents_to_avoid_excess_padding(spark, vocabulary):
    texts = [(i, " a" * 39) for i in range(100)]
    docs = documents(spark, texts)
    assert assert_packed(
        pack_documents(docs, vocabulary, END, window=64).collect(), texts, 64
    ) == [64] * 62 + [32]
    unsplit_chunks = pack_documents(
        docs, vocabulary, END, window=64, most_padding=64
    ).collect()
    assert assert_packed(unsplit_chunks, texts, 64) == [40] * 100


def test_sequences_are_assembled_and_padded(spark, vocabulary):
    chunks_df = pack_documents(
        documents(spark, ["a a", None]), vocabulary, END, window=6
    )
    [sequence] = assemble_sequences(chunks_df, 6, pad_id=7).collect()
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.lengths) == (
        [64, 257, END, END, 7, 7],
        [3, 1],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, END).collect() == []
