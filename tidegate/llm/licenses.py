"""Find licence texts and notices in documents by the Dice coefficient of their word bigrams.

The scan is a single expression of built-in functions: no Python runs on the executors, and nothing is shuffled. The
templates are embedded in the query plan as literals.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from itertools import groupby, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_sort,
    array_union,
    call_function,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidegate.functions.binding import let
from tidegate.functions.literals import array_literal, literal_rows, sql_text
from tidegate.llm.license_templates import TEMPLATES, Template
from tidegate.llm.line_runs import find_matching_runs

_WORD = r"\p{L}+|\p{N}+"
# Text that varies between copies of the same licence: URLs and version number formatting.
_NOISE = r"(?<!\p{L})(?:https?://\S+|v(?:ersion)?(?=\.? ?\d))|(?<=\d)\.0\b"
_NOISE_START = r"https?://|v(?:ersion)?\.? ?\d|0"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]*+"
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"(?<=[.!?])\s+"
_TEMPLATE_SCHEMA = "struct<license: string, family: string, bigrams: array<string>, fewest: int, most: int>"
_MATCH_SCHEMA = "struct<license: string, family: string, dice: double, passage: string>"
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add ``matches`` and the best match's ``license``, ``family`` and ``dice`` (null if nothing matches).

    The passages compared are the full text and each paragraph, line and sentence. A passage matches its most similar
    template if their Dice coefficient is at least ``min_dice``. Templates too large or too small to reach that
    threshold are skipped. ``matches`` lists each licence once with its best passage, sorted by descending score. Ties
    are broken by the longer template, then by ascending licence identifier.

    Every run of adjacent lines is also a passage, and may span blank lines. Among overlapping matching runs, the
    longest template wins, then the highest score, so the first two clauses of BSD-3-Clause do not match BSD-2-Clause.

    A null or empty text has no matches. Rows are scanned independently, so duplicate rows are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(
            f"a Dice coefficient lies above 0 and is at most 1, got {min_dice}"
        )
    template_features = _compute_template_features(
        docs.sparkSession, templates, min_dice
    )
    template_array = array_literal(template_features, _TEMPLATE_SCHEMA)
    vocabulary = sorted(
        {bigram for template in template_features for bigram in template["bigrams"]}
    )
    # Use a SQL expression to send thousands of bigrams to the JVM in a single call.
    in_vocabulary = expr(
        f"bigram -> bigram IN ({', '.join(map(sql_text, vocabulary)) or 'NULL'})"
    )
    prefilter_pattern = _build_prefilter_pattern(
        {
            bigram
            for template in template_features
            for bigram in _select_prefilter_bigrams(template)
        }
    )

    def passes_prefilter(passage: Column) -> Column:
        return concat(lit(" "), lower(passage)).rlike(prefilter_pattern)

    def filter_known_bigrams(bigrams: Column) -> Column:
        return call_function("filter", bigrams, in_vocabulary)

    def match_bigrams(bigrams: Column) -> Column:
        return let(
            filter_known_bigrams(bigrams),
            lambda known: _find_best_template(
                known, size(bigrams), template_array, min_dice
            ),
        )

    def match_passage(passage: Column) -> Column:
        best_template = let(
            let(_extract_words(passage), _distinct_bigrams), match_bigrams
        )
        return let(
            best_template, lambda template: template.withField("passage", passage)
        )

    candidate_templates = let(
        filter_known_bigrams(let(_extract_words(col(text)), _distinct_bigrams)),
        lambda known: _filter_candidate_templates(known, template_array),
    )
    passages = array_union(
        _split_passages(col(text)),
        let(
            candidate_templates,
            lambda candidates: _extract_matching_runs(col(text), candidates, min_dice),
        ),
    )
    scored_passages = transform(F.filter(passages, passes_prefilter), match_passage)
    license_matches = let(
        array_sort(F.filter(scored_passages, lambda match: match.dice >= min_dice)),
        _best_per_license,
    )
    matches = when(passes_prefilter(col(text)), license_matches).otherwise(
        array_literal([], _MATCH_SCHEMA)
    )
    best = get("matches", 0)
    return docs.withColumn("matches", matches).withColumns(
        {name: best[name] for name in ("license", "family", "dice")}
    )


def _split_passages(text: Column) -> Column:
    parts = (
        split(text, separator) for separator in (_BLANK_LINE, r"\n", _SENTENCE_END)
    )
    return array_distinct(concat(array(text), *parts))


def _filter_candidate_templates(known_bigrams: Column, templates: Column) -> Column:
    """Keep the templates that share enough bigrams with the full text for one of its passages to match."""

    def has_min_overlap(template: Column) -> Column:
        overlap = size(array_intersect(template.bigrams, known_bigrams))
        return (size(known_bigrams) >= template.fewest) & (overlap >= template.fewest)

    return F.filter(templates, has_min_overlap)


def _extract_matching_runs(text: Column, templates: Column, min_dice: float) -> Column:
    """Return the original text of each run of adjacent lines that matches a template."""

    def tokenize_line(line: Column, index: Column) -> Column:
        line_number = (index + 1).alias("number")
        return let(
            _extract_words(line),
            lambda words: struct(
                line_number,
                words.alias("words"),
                _distinct_bigrams(words).alias("bigrams"),
            ),
        )

    def extract_runs(lines: Column) -> Column:
        nonempty_lines = F.filter(
            transform(lines, tokenize_line), lambda line: size(line.words) > 0
        )
        runs = let(
            nonempty_lines,
            lambda tokenized: find_matching_runs(tokenized, templates, min_dice),
        )
        return transform(
            runs,
            lambda run: array_join(
                F.slice(lines, run.first, run.last - run.first + 1), "\n"
            ),
        )

    return when(size(templates) > 0, let(split(text, r"\n"), extract_runs)).otherwise(
        array_literal([], "string")
    )


def _extract_words(text: Column) -> Column:
    normalized = replace(
        regexp_replace(lower(text), _NOISE, " "), lit("licenc"), lit("licens")
    )
    return regexp_extract_all(normalized, lit(_WORD), 0)


def _distinct_bigrams(words: Column) -> Column:
    count = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: concat_ws(" ", left, right),
    )
    return array_distinct(bigrams)


def _find_best_template(
    known_bigrams: Column, passage_size: Column, templates: Column, min_dice: float
) -> Column:
    """Return the best template for a passage of ``passage_size`` bigrams, as a struct that sorts best first.

    ``known_bigrams`` are the passage's bigrams that occur in any template. Their count is an upper bound on the
    overlap, as are the passage and template sizes.
    """

    def is_within_bounds(template: Column) -> Column:
        can_reach_threshold = 2 * size(known_bigrams) >= (min_dice - _TOLERANCE) * (
            passage_size + size(template.bigrams)
        )
        return (
            passage_size.between(template.fewest, template.most) & can_reach_threshold
        )

    def score_template(template: Column) -> Column:
        dice = (
            2
            * size(array_intersect(template.bigrams, known_bigrams))
            / (passage_size + size(template.bigrams))
        )
        license_fields = template.license.alias("license"), template.family.alias(
            "family"
        )
        negated_size = -size(template.bigrams)
        return let(
            dice,
            lambda score: struct(
                array(-score, negated_size).alias("order"),
                *license_fields,
                score.alias("dice"),
            ),
        )

    can_match = (
        size(known_bigrams) >= (min_dice / (2 - min_dice) - _TOLERANCE) * passage_size
    )
    return when(
        can_match,
        array_min(transform(F.filter(templates, is_within_bounds), score_template)),
    )


def _best_per_license(ranked: Column) -> Column:
    def get_best_match(license_id: Column) -> Column:
        return F.filter(ranked, lambda match: match.license == license_id)[
            0
        ].dropFields("order")

    return transform(array_distinct(ranked.license), get_best_match)


def _compute_template_features(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams, extracted as for passages, and the size bounds of a matching passage."""
    texts = literal_rows(
        spark, "text", [template.text for template in templates], "string"
    )
    min_size_ratio = min_dice / (2 - min_dice)
    return [
        {
            "license": template.license,
            "family": template.family,
            "bigrams": bigrams,
            "fewest": math.ceil(len(bigrams) * min_size_ratio - _TOLERANCE),
            "most": math.floor(len(bigrams) / min_size_ratio + _TOLERANCE),
        }
        for template, (bigrams,) in zip(
            templates,
            texts.select(_distinct_bigrams(_extract_words(col("text")))).collect(),
        )
        if bigrams
    ]


def _select_prefilter_bigrams(template: dict) -> list[str]:
    """Select enough of a template's bigrams that any matching passage must contain at least one.

    Prefer the longest, as they are the least likely to occur by chance. Both spellings of "licence" are included.
    """
    longest = sorted(template["bigrams"], key=len)[template["fewest"] - 1 :]
    spellings = (
        ({word, word.replace("licens", "licenc")} for word in bigram.split(" "))
        for bigram in longest
    )
    return [" ".join(pair) for words in spellings for pair in product(*words)]


def _build_prefilter_pattern(bigrams: set[str]) -> str:
    """Build a regex matching lower-cased raw text that could contain one of the bigrams after noise removal.

    The regex starts at the character before a word and branches like a trie, so most positions fail fast. A number at
    the start of a bigram matches any number.
    """

    def prepend_char_pattern(character: str, suffix_pattern: str) -> str:
        if character == " ":
            return f"{_WORD_SEPARATOR}(?:{_NOISE_START}|{suffix_pattern})"
        return (
            r"(?<=\p{N})" if character == "#" else re.escape(character)
        ) + suffix_pattern

    def build_trie_pattern(suffixes: Iterable[str]) -> str:
        alternatives = [
            first_char
            and prepend_char_pattern(
                first_char, build_trie_pattern(suffix[1:] for suffix in group)
            )
            for first_char, group in groupby(suffixes, key=lambda suffix: suffix[:1])
        ]
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives)})"
        )

    masked_bigrams = {
        bigram if bigram[0].isalpha() else f"# {bigram.partition(' ')[2]}"
        for bigram in bigrams
    }
    return f"[^a-z]{build_trie_pattern(sorted(masked_bigrams))}"
