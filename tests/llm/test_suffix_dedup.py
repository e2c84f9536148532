import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tidegate.llm.multikey_sort import (
    to_uint64_words,
    longest_common_prefixes,
    multikey_quicksort,
)
from tidegate.llm.suffix_dedup import _sample_splitters, remove_repeats
from tidegate.llm.suffixes import Windows


def assert_equals_brute_force(spark, rows, length=50, **options):
    def get_byte_windows(text):
        data = (text or "").encode()
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    ):
        min_doc_id_by_window |= dict.fromkeys(get_byte_windows(text), doc_id)
    result = remove_repeats(
        documents(spark, rows, kept=1, variant=2, _spans=3), length, **options
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(get_byte_windows(row.text)):
            if row.doc_id is not None and min_doc_id_by_window[window] < row.doc_id:
                removed_mask[start : start + length] = True
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        assert [tuple(span) for span in row.removed] == [
            (span[0], span[-1] + 1) for span in spans
        ]
        assert (row.kept, row.variant, row["_spans"]) == (
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            2,
            3,
        )


def generate_overlapping_texts(seed, alphabet, count=150):
    """Generate (doc_id, text) pairs with random ids and shared substrings of varying length."""
    rng, texts = random.Random(seed), [""]
    for _ in range(count):
        text = ""
        for source in rng.choices(texts, k=rng.randrange(8)):
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(120)]
            text += "".join(rng.choices(alphabet, k=rng.randrange(40)))
        texts.append(text)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_sorts_strings_and_groups_duplicates(count):
    strings = np.random.default_rng(count).choice(
        np.array([0, 255], np.uint8), (count, 19), p=[0.93, 0.07]
    )
    order, group_starts = multikey_quicksort(to_uint64_words(strings))
    expected = sorted(map(bytes, strings))
    assert (
        sorted(order) == list(range(count))
        and list(map(bytes, strings[order])) == expected
    )
    assert [expected[start] for start in group_starts] == sorted(set(expected))


def test_common_prefix_lengths_are_in_bytes():
    strings = np.array(
        [
            list(text)
            for text in (b"aaaaaaaaaab", b"aaaaaaaaabb", b"aab00000000", b"b0000000000")
        ]
    )
    assert longest_common_prefixes(to_uint64_words(strings)).tolist() == [9, 9, 2, 0]


@pytest.mark.parametrize(
    ("alphabet", "length"), [("abcdefgh é😀", 50), ("a\0", 50), ("aaaaaaab", 17)]
)
def test_removed_spans_match_brute_force(spark, alphabet, length):
    assert_equals_brute_force(
        spark, generate_overlapping_texts(length, alphabet), length
    )


def test_frequent_passages_are_deduplicated_across_buckets_and_waves(spark):
    passage = generate_prose(0, 12)
    rows = [
        (
            i,
            f"{generate_prose(i % 90 + 1, 5)} {passage} {generate_prose(i % 70 + 100, 5)}",
        )
        for i in range(300)
    ]
    rows += [(300 + i, "z" * (40 + i)) for i in range(60)]
    assert_equals_brute_force(
        spark,
        [*rows, *generate_overlapping_texts(1, "abc", 30)],
        bucket_size=100,
        waves=3,
    )


def test_new_window_between_duplicate_windows_is_compared_across_buckets(spark):
    # Synthetic rows: every bucket has earlier occurrences of both ends of a concatenated text, but its middle is new.
    rng = random.Random(0)
    shared_text = " is the state of the switches, then "
    affixes = ["".join(rng.choices("0123456789", k=14)) for _ in range(20)]
    end_windows = [
        text for affix in affixes for text in (affix + shared_text, shared_text + affix)
    ] * 60
    concatenated_texts = [
        prefix + shared_text + suffix for prefix in affixes for suffix in affixes
    ]
    middle_windows = [text[7:57] for text in concatenated_texts]
    assert_equals_brute_force(
        spark,
        list(enumerate([*end_windows, *concatenated_texts, *middle_windows])),
        bucket_size=1200,
    )


def test_skewed_prefix_is_split_across_many_buckets(spark):
    texts = [
        "z" * 2000 if doc_id % 3 == 0 else generate_prose(doc_id, 300)
        for doc_id in range(60)
    ]
    corpus_df = documents(spark, texts, variant=0).withColumn(
        "text", col("text").cast("binary")
    )
    splitters_df, num_buckets = _sample_splitters(
        corpus_df, Windows(50), sum(map(len, texts)), 40
    )
    [hot_key_row] = splitters_df.filter(col("lead") == b"z" * 16).collect()
    assert hot_key_row["last"] - hot_key_row["first"] > num_buckets / 2 > 40


def test_heavily_duplicated_row_is_sorted_once(spark):
    assert_equals_brute_force(
        spark,
        [
            (1, generate_prose(1)),
            *[(2, generate_prose(2) + generate_prose(1))] * 200,
            (3, generate_prose(2)),
        ],
        bucket_size=500,
    )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    text = generate_prose(1, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, text),
        (21, f"#{text[:49]}#"),
        (22, f"#{text[:50]}#"),
        (None, text),
    ]
    assert_equals_brute_force(
        spark,
        [
            *rows,
            (20, text),
            (30, text[60:]),
            (30, generate_prose(2)),
            (30, generate_prose(2) + text),
        ],
    )


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs = documents(
        spark, [f"é{generate_prose(0, 20)}é", f"©{generate_prose(0, 20)}è"]
    )
    retained_bytes = [
        remove_repeats(docs, whole_characters=enabled).filter("doc_id = 1").first().kept
        for enabled in (False, True)
    ]
    assert retained_bytes == [b"\xc2\xa8", "©è".encode()]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, "short"), (1, "short")]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert_equals_brute_force(spark, rows)
