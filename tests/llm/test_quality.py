import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, labels, generate_prose
from tidegate.llm import quality
from tidegate.llm.examples import sample_labelled_examples
from tidegate.llm.text_features import FEATURE_NAMES, extract_features
from tidegate.llm.texts import Texts


def made_up(number):
    """Generate synthetic prose, corrupted in one of three ways when `number` is a multiple of 4."""
    words = generate_prose(number, 20 + number % 70).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(sorted(words[:4] * 12)),
    ]
    return " ".join(words) if number % 4 else corrupted_texts[number % 3]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(made_up, range(600)), strength="old", label="mine")


@pytest.fixture(scope="module")
def ranker(spark, docs):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    return quality.fit_on_labels(
        docs,
        labels(
            spark, "quality", [*label_rows, (None, 0), (1, None), (2, 1), (9999, 0)]
        ),
    )


def test_features_are_ratios_over_full_text():
    feature_matrix = extract_features(Texts.of(pa.array(["Aé é é|\nAé é é|", None])))
    features = dict(zip(FEATURE_NAMES, feature_matrix[0], strict=True))
    assert (features["capitals"], features["sign '|'"], features["repeated lines"]) == (
        2 / 15,
        2 / 15,
        1 / 2,
    )
    assert (features["doubled words"], features["repeated word triples"]) == (
        0,
        1 / 4,
    ) and not feature_matrix[1].any()


def test_held_out_documents_are_classified_correctly(docs, ranker):
    ranked_df = ranker.add_strength(docs)
    predictions = (
        quality.add_predictions(
            ranked_df, quality.quantile_threshold(ranked_df), pass_mark=0.7
        )
        .where("doc_id >= 400")
        .collect()
    )
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.7)
        and row.label == "mine"
        for row in predictions
    )


def test_clean_corpus_is_retained_unless_reject_share_is_set(docs, ranker):
    clean_df = docs.where("doc_id % 4 > 0")
    assert quality.filter_by_quality(clean_df, ranker).count() == 450
    filtered_df = quality.filter_by_quality(clean_df, ranker, reject_share=0.2)
    assert filtered_df.schema == docs.schema and 360 <= filtered_df.count() <= 363


def test_threshold_is_exact_quantile_and_does_not_split_ties(spark):
    ranked_df = spark.createDataFrame(
        [(float(value),) for value in (-3, -1, 2, 2, 2, 2, 5, 6, 7, 8)],
        "strength double",
    )
    reject_fractions = [None, 0, 0.1, 0.5, 0.6, 1]
    assert [
        quality.quantile_threshold(ranked_df, fraction) for fraction in reject_fractions
    ] == [0.5, -4, -2, 0.5, 3.5, 9]


def test_borderline_document_filtering_depends_on_corpus_quality(spark):
    # Synthetic noise: the more symbols a text contains, the more often it is labelled low quality.
    texts_by_noise = [
        generate_prose(0, 80) + " #" * 4 * noise_level for noise_level in range(11)
    ]
    rows = [
        (text, int(i % 10 >= noise_level))
        for noise_level, text in enumerate(texts_by_noise)
        for i in range(40)
    ]
    labels_df = labels(
        spark, "quality", [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    )
    ranker = quality.fit_on_labels(
        documents(spark, [text for text, _ in rows]), labels_df
    )
    low_quality, high_quality = (
        [text for text, label in rows if label == target_label]
        for target_label in (0, 1)
    )
    assert quality.filter_by_quality(
        documents(spark, high_quality), ranker
    ).count() == len(high_quality)
    retained_texts = {
        row.text
        for row in quality.filter_by_quality(
            documents(spark, high_quality + low_quality * 4), ranker
        ).collect()
    }
    assert (
        texts_by_noise[0] in retained_texts and texts_by_noise[5] not in retained_texts
    )


@pytest.mark.parametrize("share", [0, 0.05, 0.6])
def test_calibration_estimates_low_quality_fraction_regardless_of_strength_offset(
    share,
):
    rng = np.random.default_rng(0)
    is_good = rng.random(20_000) < 0.75
    sample, corpus = (
        rng.normal(np.where(good_mask, 1, -1))
        for good_mask in (is_good, np.arange(20_000) >= share * 20_000)
    )
    estimated_fractions = {
        quality._calibrate(sample + offset, is_good).poor_count(
            corpus + offset, np.ones(20_000)
        )
        / 20_000
        for offset in (-3, 0, 3)
    }
    assert list(estimated_fractions) == [pytest.approx(share, abs=0.01)]


def test_learns_ranking_from_pairwise_preferences(spark):
    docs = documents(
        spark, [generate_prose(doc_id, 80) + " #" * doc_id for doc_id in range(60)]
    )
    pairs = [
        (winner, loser)
        for winner in range(0, 60, 2)
        for loser in range(winner + 2, 60, 2)
    ]
    preferences_df = spark.createDataFrame(
        [*pairs, *pairs, (None, 1), (1, 999), (3, 3)], "winner long, loser long"
    )
    ranked_pdf = (
        quality.fit_on_preferences(docs, preferences_df)
        .add_strength(docs.where("doc_id % 2 = 1"))
        .toPandas()
    )
    assert np.corrcoef(ranked_pdf.doc_id, ranked_pdf.strength.rank())[0, 1] < -0.97


def test_sample_is_bounded_and_deterministic(spark, docs):
    labels_df = labels(
        spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(5000)]
    )
    repartitioned_dfs = labels_df.repartition(1), labels_df.repartition(5)
    first_df, second_df = (
        sample_labelled_examples(docs, df, "quality", 50, "doc_id", "text")
        for df in repartitioned_dfs
    )
    assert first_df.count() == 50 and sorted(first_df.collect()) == sorted(
        second_df.collect()
    )


def test_scores_edge_case_rows(spark, ranker):
    ranked_df = ranker.add_strength(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")])
    )
    predictions = quality.add_predictions(
        ranked_df, quality.quantile_threshold(ranked_df)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        len({(row.text or "", row.score) for row in predictions})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert quality.filter_by_quality(documents(spark, []), ranker).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 1)], [(0, 0)]])
def test_retains_all_documents_when_a_label_class_is_missing(spark, docs, known):
    assert (
        quality.filter_by_quality(
            docs, quality.fit_on_labels(docs, labels(spark, "quality", known))
        ).count()
        == 600
    )
