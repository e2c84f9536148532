"""Test toxicity scoring. The abusive sentences here are synthetic test data."""

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, labels, generate_prose
from tidegate.llm.toxic_grammar import Finding, TokenClass
from tidegate.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tidegate.llm.transducers import Arc, Transducer

INSULT, RUDE, PILED_ON, THREAT, TARGETED, MENACING, NEGATED, REPORTED, SUSTAINED = (
    Finding
)
CLAUSES = {
    "You are an IDIOT.": (1, [INSULT | TARGETED]),
    "What a stupid, worthless moron": (1, [INSULT | PILED_ON]),
    "You are not an idiot.": (0, [INSULT | TARGETED | NEGATED]),
    "You aren’t a loser": (0, [INSULT | TARGETED | NEGATED]),
    "No, you idiot!": (1, [INSULT | TARGETED]),
    "You are not a fool but an idiot": (1, [INSULT | PILED_ON | TARGETED]),
    "Someone called me an idiot.": (0, [INSULT | REPORTED]),
    'The note read "Go away. You idiot" in red.': (0, [INSULT | TARGETED | REPORTED]),
    'An open " quote\nYou idiot': (1, [INSULT | TARGETED]),
    "They said so. You idiot.": (1, [INSULT | TARGETED]),
    "I will hurt you.": (1, [THREAT | MENACING]),
    "Go kill yourself": (1, [THREAT | MENACING]),
    "I will never hurt you.": (0, [THREAT | MENACING | NEGATED]),
    "I will hurt you, fool": (1, [RUDE | THREAT | TARGETED | MENACING]),
    "An idiot.\nFine. A moron. Not a fool.": (
        1,
        [INSULT, INSULT | SUSTAINED, RUDE | NEGATED],
    ),
    "Not an idiot. Take out the trash.": (0, [INSULT | NEGATED, RUDE]),
    "We will kill the process.": (0, [THREAT]),
    "Take out the trash. Thank you.": (0, [RUDE]),
    "Beat the eggs. Idioms are fun.": (0, []),
}


def test_transducer_composition_chains_outputs_and_unions_weights():
    running_sum = Transducer(
        0, lambda acc, x: Arc((acc + x) % 3, (acc + x) % 3, 1 * (x == 2))
    )
    repeat_detector = Transducer(
        None, lambda previous, symbol: Arc(symbol, symbol, 2 * (symbol == previous))
    )
    assert running_sum.then(repeat_detector).compile([0, 1, 2]).run(
        [1, 0, 2, 1, 1, 0]
    ) == [(1, 2), (2, 1), (5, 2)]


def test_scores_toxicity_at_clause_level(spark):
    scored_rows = score_toxicity(documents(spark, CLAUSES), ToxicityModel()).collect()
    assert {
        row.text: (row.predicted, [clause.findings for clause in row.clauses])
        for row in scored_rows
    } == CLAUSES


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(0, 50_000) + " Go, you moron"),
        (50, "idiot"),
        (50, "idiot"),
    ]
    docs = documents(spark, rows, score="old", clauses="old", findings="mine")
    scored_rows = score_toxicity(docs, ToxicityModel()).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 and row.findings == "mine" for row in scored_rows
    )
    assert sorted(row.clauses[0].words for row in scored_rows if row.predicted) == [
        "go , you moron",
        "idiot",
        "idiot",
    ]
    non_toxic_df = drop_toxic(docs, ToxicityModel())
    assert non_toxic_df.schema == docs.schema and sorted(
        row.doc_id for row in non_toxic_df.collect()
    ) == list(range(len(EDGE_CASE_TEXTS)))
    assert score_toxicity(documents(spark, []), ToxicityModel()).collect() == []


def test_training_learns_new_insults_and_overrides_default_terms(spark):
    rng = random.Random(0)
    insults = ["zorgle", "quib", "flarnix", "wugzor", "grell"]

    def generate_text(doc_id):
        words = (
            generate_prose(doc_id).split()
            + ["scum"] * (doc_id % 3 == 0)
            + rng.choices(insults, k=2 * (doc_id % 5 == 0))
        )
        return " ".join(rng.sample(words, len(words)))

    # One toxic text is heavily duplicated, and its harmless word "teapot" is otherwise rare.
    texts = [
        *map(generate_text, range(1000)),
        *["teapot zorgle quib"] * 100,
        "a teapot",
        "my teapot",
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(700)] + [
        (doc_id, 1) for doc_id in range(1000, 1100)
    ]
    edge_case_labels = [
        (1100, 0),
        (1100, 0),
        (None, 1),
        (701, None),
        (702, 1),
        (702, 0),
        (703, 7),
        (5000, 1),
    ]
    docs = documents(spark, texts, label=1, toxic=1)
    model = fit_toxicity(docs, labels(spark, "toxic", label_rows + edge_case_labels))
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs, model).filter("predicted = 1").collect()
    }
    assert flagged_ids == {*range(0, 1000, 5), *range(1000, 1100)}


@pytest.mark.parametrize("known", [[], [(1, 0)], [(0, 1)], [(2, 1), (3, 0)]])
def test_grammar_still_applies_with_insufficient_labels(spark, known):
    docs = documents(spark, ["you idiot", "good day", None, ""])
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels(spark, "toxic", known)))
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [
        1,
        0,
        0,
        0,
    ]


def test_learning_a_stem_requires_multiple_words(spark):
    toxic_words = ["zorgle", "zorgish", "zorgan", "grumpless"]
    texts = [
        f"{generate_prose(doc_id)} {toxic_words[doc_id // 5 % 4] * (doc_id % 5 == 0)}"
        for doc_id in range(400)
    ]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    scored_df = score_toxicity(
        documents(spark, ["zorgfest", "grumpless", "grumpy"]), model
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [1, 1, 0]


def test_learns_terms_toxic_only_in_combination_without_affecting_threat_detection(
    spark,
):
    rng = random.Random(0)
    slurs = [f"{letter}zx" for letter in "abcdefghijklmnopqrst"]

    def generate_text(doc_id):
        selected_slurs = (
            rng.sample(slurs, 10)
            if doc_id % 5 == 0
            else [slurs[doc_id // 25 % 20]] * (doc_id % 25 == 1)
        )
        return " ".join(
            [
                generate_prose(doc_id),
                *(
                    f"{'You' if len(selected_slurs) == 1 else 'A'} {slur}."
                    for slur in selected_slurs
                ),
            ]
        )

    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)]
    )
    model = fit_toxicity(documents(spark, map(generate_text, range(1000))), labels_df)
    assert {model.lexicon.terms.get(slur) for slur in slurs} == {TokenClass.RUDE}
    expected = {
        "An azx.": 0,
        "An azx. A bzx. A tzx.": 1,
        "I will hurt you.": 1,
        "We will kill the process.": 0,
    }
    assert {
        row.text: row.predicted
        for row in score_toxicity(documents(spark, expected), model).collect()
    } == expected
