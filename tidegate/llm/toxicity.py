"""Score texts for toxicity based on the clauses matched by a weighted finite-state grammar.

A matched clause's probability of being toxic is the logistic function of its path weight, and a text is toxic if any
clause is. The built-in model needs no labels. Given labels, the weights and insults in any language are learned from a
bounded sample. Scoring takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode_outer

from tidegate.llm.arrays import (
    nest,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions_within_runs,
    concat_ranges,
    runs,
)
from tidegate.llm.examples import sample_labelled_examples
from tidegate.llm.runtime import ScratchDirectory, prepare
from tidegate.llm.texts import Texts, clean_text, map_texts
from tidegate.llm.toxic_grammar import Finding, TokenClass, clause_machine
from tidegate.llm.toxic_lexicon import BUILT_IN_WORDS, Lexicon, Tokens, learn_lexicon

# A matched clause's log odds are the sum of its findings' weights. These values also serve as the prior for fitting.
BUILT_IN_WEIGHTS = {
    Finding.INSULT: 1.0,
    Finding.RUDE: -1.0,
    Finding.PILED_ON: 1.5,
    Finding.THREAT: -1.0,
    Finding.TARGETED: 2.5,
    Finding.MENACING: 2.5,
    Finding.NEGATED: -6.0,
    Finding.REPORTED: -5.0,
    Finding.SUSTAINED: 0.0,
}
THRESHOLD = 0.5
_PRIOR_VARIANCE = 9.0
_FIT_ITERATIONS = 60
_SCORE_SCHEMA = (
    "score double, clauses array<struct<words: string, findings: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a weight per finding, and the background log odds that a text with no matched clause is toxic."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon(BUILT_IN_WORDS))
    weights: Mapping[Finding, float] = field(default_factory=BUILT_IN_WEIGHTS.copy)
    background: float = -5.0

    def verdict(self, text: Column | str) -> Column:
        """Return the text's ``score`` and matched ``clauses``, each with a :class:`Finding` bitmask and a score."""
        return map_texts(self._judge, clean_text(text), _SCORE_SCHEMA)

    def _judge(self, texts: Texts) -> pa.Array:
        tokens = Tokens.of(texts)
        starts, ends, findings = _match_clauses(self.lexicon.classify(tokens))
        doc_indices = (
            np.searchsorted(sizes_to_offsets(tokens.counts), ends, "right") - 1
        )
        findings[_find_sustained_abuse(findings, doc_indices)] |= Finding.SUSTAINED
        logits = _encode_findings(findings) @ np.array(
            [self.weights[finding] for finding in Finding]
        )
        hazards = np.logaddexp(0, self.background) + np.bincount(
            doc_indices, np.logaddexp(0, logits), len(texts)
        )
        words = nest(
            tokens.distinct.take(tokens.codes[concat_ranges(starts, ends - starts)]),
            ends - starts,
        )
        clauses = pa.StructArray.from_arrays(
            [pc.binary_join(words, " "), findings.astype(np.int32), _logistic(logits)],
            ["words", "findings", "score"],
        )
        clauses_by_doc = nest(clauses, np.bincount(doc_indices, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [-np.expm1(-hazards), clauses_by_doc], ["score", "clauses"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 40_000,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Extend the built-in model with insults and weights learned from at most ``max_examples`` labelled documents."""
    spark = prepare(docs.sparkSession)
    sample = sample_labelled_examples(
        docs, labels, label, max_examples, key, text
    ).withColumn("text", clean_text("text"))
    with ScratchDirectory(spark) as scratch:
        examples = scratch.table(sample)
        model = ToxicityModel(learn_lexicon(examples, BUILT_IN_WORDS))
        findings = explode_outer(model.verdict("text").clauses.findings).alias(
            "findings"
        )
        grouped_findings = examples.select("doc_id", "label", findings).groupBy(
            "doc_id", "label", "findings"
        )
        counts = (
            grouped_findings.agg(count("findings").alias("clauses")).fillna(0).toArrow()
        )
    return _fit_weights(
        model, counts.sort_by([("doc_id", "ascending"), ("findings", "ascending")])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the matched ``clauses``.

    The score depends only on the text, so duplicate rows score the same. Null or empty text gets the model's low
    background score.
    """
    prepare(docs.sparkSession)
    scored_docs = docs.withColumn("score", model.verdict(text))
    score = col("score.score")
    predicted = (score >= THRESHOLD).cast("int")
    return scored_docs.withColumns(
        {"score": score, "predicted": predicted, "clauses": col("score.clauses")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Filter out the documents that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    prepare(docs.sparkSession)
    return docs.filter(model.verdict(text).score < THRESHOLD)


def _match_clauses(
    token_classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first token index, terminating token index and findings of each matched clause.

    The state machine resets on each line and only matches lines with an abusive or violent token, so others are skipped.
    """
    line_ends = np.flatnonzero(token_classes == TokenClass.LINE_END)
    lines = np.unique(
        np.searchsorted(
            line_ends,
            np.flatnonzero(
                (token_classes >= TokenClass.INSULT)
                & (token_classes <= TokenClass.VIOLENCE)
            ),
        )
    )
    line_starts = np.append(0, line_ends + 1)[lines]
    scan_indices = concat_ranges(line_starts, line_ends[lines] + 1 - line_starts)
    positions, findings = (
        np.array(clause_machine().run(token_classes[scan_indices].tobytes()), np.int64)
        .reshape(-1, 2)
        .T
    )
    clause_starts = np.append(0, np.flatnonzero(token_classes >= TokenClass.QUOTE) + 1)
    return (
        clause_starts[
            np.searchsorted(clause_starts, scan_indices[positions], "right") - 1
        ],
        scan_indices[positions],
        findings,
    )


def _find_sustained_abuse(findings: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the indices of abusive clauses after the first in each document, ignoring negated and reported ones."""
    is_negated_or_reported = findings & (Finding.NEGATED | Finding.REPORTED) > 0
    abusive_indices = np.flatnonzero(
        (findings & (Finding.INSULT | Finding.RUDE) > 0) & ~is_negated_or_reported
    )
    return abusive_indices[positions_within_runs(doc_indices[abusive_indices]) > 0]


def _encode_findings(findings: np.ndarray) -> np.ndarray:
    return (findings[:, None] & np.array(list(Finding)) > 0).astype(float)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_weights(model: ToxicityModel, counts: pa.Table) -> ToxicityModel:
    """Fit maximum a posteriori weights by Fisher scoring, with a normal prior centred on the model's weights."""
    starts, sizes = runs(counts["doc_id"].to_numpy())
    doc_indices = sizes_to_parent_indices(sizes)
    is_toxic = counts["label"].to_numpy()[starts]
    clause_counts = counts["clauses"].to_numpy()
    features = _encode_findings(counts["findings"].to_numpy())
    prior = np.array(
        [*(model.weights[finding] for finding in Finding), model.background]
    )
    params = prior.copy()
    for _ in range(_FIT_ITERATIONS):
        logits = features @ params[:-1]
        hazards = np.logaddexp(0, params[-1]) + np.bincount(
            doc_indices, clause_counts * np.logaddexp(0, logits)
        )
        weight_derivatives = [
            np.bincount(doc_indices, clause_counts * _logistic(logits) * column)
            for column in features.T
        ]
        jacobian = np.column_stack(
            [*weight_derivatives, np.full(len(starts), _logistic(params[-1]))]
        )
        odds_against = 1 / np.expm1(hazards.clip(max=50))
        gradient = (
            np.where(is_toxic, odds_against, -1) @ jacobian
            - (params - prior) / _PRIOR_VARIANCE
        )
        fisher_information = (
            jacobian.T * odds_against @ jacobian + np.eye(len(prior)) / _PRIOR_VARIANCE
        )
        step = np.linalg.solve(fisher_information, gradient)
        params += step / max(2, 2 * np.abs(step).max())
    return replace(
        model,
        weights=dict(zip(Finding, params[:-1].tolist())),
        background=float(params[-1]),
    )
