"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import math
import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "é",
    "\0\0\0",
    "😀 漢字 ß İ",
    "word " * 30_000,
]


def documents(spark, rows, num_partitions=3, **extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` tuples or auto-numbered texts, with extra constant columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def embeddings(spark, rows, element_type=None, **extra_columns):
    """Build a DataFrame from ``(vec_id, embedding)`` tuples, with extra constant columns."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array(
            [row[1] for row in rows], pa.list_(element_type or pa.float64())
        ),
        **{name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def labels(spark, label_col, rows):
    ids, values = (pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1))
    return spark.createDataFrame(pa.table({"doc_id": ids, label_col: values}))


def generate_prose(seed, num_words=60):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ko mi tu len sor pa vi del un".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def brute_force_top_k(vectors, queries, k):
    """Return each query's top-k inner-product matches as ``(query_id, rank, vec_id, score)`` tuples.

    ``vectors`` and ``queries`` both map ids to vectors.
    """
    results = []
    for query_id, query in queries.items():
        scores = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def collect_sorted_rows(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
