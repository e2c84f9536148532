"""Token classes for the toxicity grammar: a built-in seed lexicon plus insults learned from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidegate.llm import characters
from tidegate.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, runs
from tidegate.llm.shingles import build_shingle_sets, hash_words
from tidegate.llm.texts import Texts
from tidegate.llm.toxic_grammar import TokenClass

# English, German, French and Spanish function words and punctuation, plus common English abusive terms.
_BUILT_IN = {
    TokenClass.INSULT: """
        asshole assholes bastard bastards bitch cretin dickhead dumbass halfwit idiot idiotic idiots imbecile jackass
        loser losers moron moronic morons scum scumbag
    """,
    TokenClass.RUDE: """
        clown clowns creep disgusting dumb filth filthy fool fools freak fuck fucking garbage jerk liar pathetic pig
        stupid trash ugly useless vermin worthless
    """,
    TokenClass.VIOLENCE: """
        beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle
        erschießen schlagen töten umbringen  frapper tuer  golpear matar matarte
    """,
    TokenClass.INTENT: "deserve deserves going gonna ll shall should wanna want will  werde werden  allons vais  vamos voy",
    TokenClass.TARGET: "u ya you your yours yourself yourselves  dich dir du euch  te toi tu vous  eres tú usted",
    TokenClass.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not shouldn't wasn't
        weren't won't wouldn't  kein keine nicht nie niemals  aucun jamais pas  jamás ningún nunca
    """,
    TokenClass.REPORT: """
        called calling calls claimed claims quoted reported said saying says shouted told writes wrote yelled
        nannte sagt sagte schrieb  dit traité écrit  dice dijo escribió llamó
    """,
    TokenClass.PAUSE: ", : ( ) – — but  aber sondern  mais  pero sino",
    TokenClass.QUOTE: '" « » “ ” „',
    TokenClass.STOP: ". ! ? ; … 。",
}
BUILT_IN_WORDS = {
    word: token_class
    for token_class, words in _BUILT_IN.items()
    for word in words.split()
} | {"\n": TokenClass.LINE_END}
ABUSE_CLASSES = (TokenClass.INSULT, TokenClass.RUDE)
# A term is either a whole word or a stem: a prefix of one of these lengths followed by "*".
_STEM_LENGTHS = (4, 5, 7)
# A stem is learned only if no single longer term accounts for more than this share of its toxic occurrences.
_MAX_STEM_SHARE = 0.7

# Limits on the number of terms counted and then modelled, which bound the data that fitting broadcasts and collects.
_MOST_COUNTED_TERMS = 200_000
_MOST_WEIGHED_TERMS = 10_000
_MIN_TOXIC_OCCURRENCES = 3
_MIN_TOXIC_SHARE = 0.5
# A term is learned if it makes a document toxic on its own with at least this probability.
_MIN_PROBABILITY = 0.15
# A term is classed as rude, not as an insult, if the odds that a document containing it is toxic are below this.
_INSULT_ODDS = 6
# Shingle size in words. Exact duplicates and most near-duplicates share the same minimum shingle hash (MinHash).
_ORIGIN_WORDS = 5
_FIT_ITERATIONS = 300


class Tokens(NamedTuple):
    """Lowercased tokens for a batch of texts, dictionary-encoded as ``codes`` into the ``distinct`` values."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        """Tokenize into alphanumeric words, keeping a trailing "n't". Each other symbol or line feed is one token."""
        lowered = pc.replace_substring(
            pc.utf8_lower(texts.to_arrow(pa.string())), "’", "'"
        )
        texts = Texts.of(pc.binary_join_element_wise(lowered, "\n", ""))
        data = texts.data
        classes = characters.classify_bytes(texts.data)
        in_word = classes <= characters.MARK
        apostrophes = np.flatnonzero(data == ord("'"))
        in_word[apostrophes] = (data[apostrophes - 1] == ord("n")) & (
            data[apostrophes + 1] == ord("t")
        )
        is_token_start = ~(
            in_word & texts.before(in_word, False)
        ) & ~characters.is_continuation(data)
        in_token = (classes != characters.SPACE) | (data == ord("\n"))
        token_offsets = np.flatnonzero(np.append(is_token_start[in_token], True))
        encoded = (
            Texts(data[in_token], token_offsets)
            .to_arrow(pa.string())
            .dictionary_encode()
        )
        counts = np.diff(
            np.searchsorted(np.flatnonzero(is_token_start & in_token), texts.offsets)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def forms(self) -> list[pa.Array]:
        """Return each distinct token's terms, least specific first. A stem is null if the token is too short for it."""
        lengths, forms = pc.utf8_length(self.distinct), []
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length), "*", ""
            )
            forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
        return [*forms, self.distinct]

    def uses(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs for all occurrences of ``terms``."""
        term_indices = np.asarray(
            pc.index_in(pa.concat_arrays(self.forms()), terms).fill_null(-1)
        )
        matched = term_indices.reshape(-1, len(self.distinct))[:, self.codes]
        pairs = np.sort(
            (sizes_to_parent_indices(self.counts) * len(terms) + matched)[matched >= 0]
        )
        return np.divmod(pairs[runs(pairs)[0]], max(len(terms), 1))


@dataclass(frozen=True)
class Lexicon:
    """Maps terms to token classes. Whole words take precedence over stems, and longer stems over shorter ones."""

    terms: Mapping[str, TokenClass]

    def classify(self, tokens: Tokens) -> np.ndarray:
        """Return the class of each token."""
        known_terms = pa.array(list(self.terms), pa.string())
        classes = np.array([*self.terms.values(), TokenClass.OTHER], np.uint8)
        term_indices = pc.coalesce(
            *(pc.index_in(form, known_terms) for form in reversed(tokens.forms()))
        )
        return classes[np.asarray(term_indices.fill_null(-1))][tokens.codes]


class _TermOccurrences(NamedTuple):
    """Zero-based (document, term) index pairs over ``term_count`` terms. Duplicate documents share ``origins``."""

    docs: np.ndarray
    origins: np.ndarray
    terms: np.ndarray
    term_count: int

    def independent_texts(self) -> np.ndarray:
        """Return each term's effective number of origins: all if equally frequent, close to 1 if one dominates."""
        (terms, _), origin_counts = np.unique(
            [self.terms, self.origins], axis=1, return_counts=True
        )
        totals, sum_squares = (
            np.bincount(terms, origin_counts**power, self.term_count)
            for power in (1, 2)
        )
        return totals**2 / np.maximum(sum_squares, 1)

    def alone_among(self, term_mask: np.ndarray) -> np.ndarray:
        """Count, for each term, the documents in which it is the only term selected by ``term_mask``."""
        docs = self.docs[term_mask[self.terms]]
        terms = self.terms[term_mask[self.terms]]
        return np.bincount(
            terms[np.bincount(docs)[docs] == 1], minlength=self.term_count
        )


def learn_lexicon(
    examples: DataFrame, seed_lexicon: Mapping[str, TokenClass]
) -> Lexicon:
    """Add terms that predict toxic ``examples`` to ``seed_lexicon``, and drop abusive seeds that clean ones refute.

    A noisy-OR model gives each term a probability of making a document toxic. A term that only co-occurs with real
    insults, like any word in a heavily duplicated toxic text, is explained away and gets zero probability. Co-occurring
    insults also explain each other away, so a term is learned too if it stays significant after discounting duplicates.

    A new term is classed as an insult only if it has been observed to make a text toxic on its own. Otherwise it is
    classed as rude, and the model weights determine how much rude language makes a text toxic.
    """
    label_counts = dict(examples.groupBy("label").count().collect())
    seed_terms = sorted(
        term
        for term, token_class in seed_lexicon.items()
        if token_class in ABUSE_CLASSES
    )
    frequent_terms = _count_terms(examples.filter("label = 1"), None).filter(
        col("count") >= _MIN_TOXIC_OCCURRENCES
    )
    frequent_terms = frequent_terms.orderBy(desc("count"), "term").limit(
        _MOST_COUNTED_TERMS
    )
    toxic_by_term = dict.fromkeys(seed_terms, 0) | _as_dict(frequent_terms)
    clean_by_term = _as_dict(
        _count_terms(examples.filter("label = 0"), list(toxic_by_term))
    )
    terms = np.array(
        [
            term
            for term in sorted(toxic_by_term)
            if seed_lexicon.get(term, TokenClass.INSULT) in ABUSE_CLASSES
        ],
        object,
    )
    toxic_counts, clean_counts = (
        np.array([counts.get(term, 0) for term in terms])
        for counts in (toxic_by_term, clean_by_term)
    )

    base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    llr = _log_likelihood_ratio(toxic_counts, clean_counts, base_rate)
    llr[
        _max_covered_term_counts(terms, toxic_counts) > _MAX_STEM_SHARE * toxic_counts
    ] = 0
    # Correct for multiple testing: the more terms are tested, the higher a harmless one can score by chance.
    min_llr = np.log(len(terms) + 100)
    num_significant = np.count_nonzero(llr >= min_llr)
    top_indices = np.argsort(-llr, kind="stable")[
        : min(num_significant, _MOST_WEIGHED_TERMS)
    ]
    rejected_terms = set(terms[clean_counts >= toxic_counts + _MIN_TOXIC_OCCURRENCES])
    terms, toxic_counts, clean_counts = (
        terms[top_indices],
        toxic_counts[top_indices],
        clean_counts[top_indices],
    )

    occurrences = _collect_term_occurrences(
        examples.filter("label = 1"), terms.tolist()
    )
    has_insult_odds = toxic_counts >= _INSULT_ODDS * (clean_counts + 1)
    # Built-in words and stems that cover several words cannot be artifacts of a single duplicated text.
    is_trusted = (
        has_insult_odds
        & (clean_counts == 0)
        & np.array([term in seed_lexicon or term.endswith("*") for term in terms], bool)
    )
    is_widespread = (
        _log_likelihood_ratio(occurrences.independent_texts(), clean_counts, base_rate)
        >= min_llr
    )
    is_learned = (
        is_trusted
        | is_widespread
        | (
            _fit_noisy_or(
                occurrences.docs, occurrences.terms, clean_counts, label_counts
            )
            >= _MIN_PROBABILITY
        )
    )
    is_insult = is_trusted | has_insult_odds & (
        occurrences.alone_among(is_learned) >= clean_counts + _MIN_TOXIC_OCCURRENCES
    )

    retained_seeds = {
        term: token_class
        for term, token_class in seed_lexicon.items()
        if term not in rejected_terms
    }
    learned_terms = {
        term: seed_lexicon.get(term, TokenClass.RUDE) for term in terms[is_learned]
    }
    return Lexicon(
        retained_seeds
        | learned_terms
        | dict.fromkeys(terms[is_insult], TokenClass.INSULT)
    )


def _as_dict(counts: DataFrame) -> dict[str, int]:
    return dict(zip(*counts.toArrow().to_pydict().values()))


def _count_terms(examples: DataFrame, vocabulary: list[str] | None) -> DataFrame:
    """Return the document frequency (``count``) of each ``term``, restricted to ``vocabulary`` if given."""
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(
        None if vocabulary is None else pa.array(vocabulary, pa.string())
    )

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.of(Texts.of(batch["text"]))
            terms = (
                pa.concat_arrays(tokens.forms()).unique().drop_null()
                if broadcast_terms.value is None
                else broadcast_terms.value
            )
            counts = np.bincount(tokens.uses(terms)[1], minlength=len(terms))
            yield pa.record_batch({"term": terms, "count": counts}).filter(counts > 0)

    partial_counts = examples.select("text").mapInArrow(
        count_batch_terms, "term string, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def _collect_term_occurrences(
    examples: DataFrame, terms: list[str]
) -> _TermOccurrences:
    """Collect an (example, term index) pair to the driver for each of the ``terms`` that an example contains."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            rows, term_indices = Tokens.of(texts).uses(pa.array(terms, pa.string()))
            shingles, sizes = build_shingle_sets(*hash_words(texts), _ORIGIN_WORDS)
            min_hashes = np.append(shingles.view(np.int64), 0)[
                sizes_to_offsets(sizes)[rows]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "origin": min_hashes,
                    "place": term_indices,
                }
            )

    occurrences = examples.mapInArrow(
        find_occurrences, "doc_id long, origin long, place long"
    ).toArrow()
    occurrences = occurrences.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    doc_ids, min_hashes, term_indices = (
        column.to_numpy() for column in occurrences.columns
    )
    return _TermOccurrences(
        sizes_to_parent_indices(runs(doc_ids)[1]), min_hashes, term_indices, len(terms)
    )


def _max_covered_term_counts(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the highest count among the other terms each stem covers, so "worthless" alone cannot yield "worth*"."""
    max_counts = Counter()
    for term, count in zip(terms, counts.tolist()):
        for stem in {f"{term[:length]}*" for length in _STEM_LENGTHS} - {term}:
            max_counts[stem] = max(max_counts[stem], count)
    return np.array([max_counts[term] for term in terms])


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic share against the base rate, or 0 if the share is low."""
    share = (toxic_counts / np.maximum(toxic_counts + clean_counts, 1)).clip(
        1e-9, 1 - 1e-9
    )
    ratio = toxic_counts * np.log(share / base_rate) + clean_counts * np.log(
        (1 - share) / (1 - base_rate)
    )
    return np.where(share >= max(_MIN_TOXIC_SHARE, base_rate), ratio, 0)


def _fit_noisy_or(
    docs: np.ndarray,
    terms: np.ndarray,
    clean_counts: np.ndarray,
    label_counts: Mapping[int, int],
) -> np.ndarray:
    """Estimate each term's noisy-OR probability by maximum likelihood from its occurrences in toxic ``docs``.

    Add-one smoothing is applied to ``clean_counts``. With ``hazard = -log(1 - probability)`` the log-likelihood is
    concave, and multiplicative updates keep hazards positive. A leak accounts for toxic documents no term explains.
    """
    hazards = np.full(len(clean_counts), 0.1)
    leak = 0.01
    for _ in range(_FIT_ITERATIONS):
        doc_hazards = np.bincount(docs, hazards[terms], label_counts.get(1, 0)) + leak
        doc_gradients = 1 / np.expm1(doc_hazards.clip(1e-9, 50))
        hazards *= np.sqrt(
            np.bincount(terms, doc_gradients[docs], len(hazards)) / (clean_counts + 1)
        ).clip(0.5, 2)
        leak *= np.sqrt(
            (doc_gradients.sum() + 1 / leak) / (label_counts.get(0, 0) + 1)
        ).clip(0.5, 2)
    return -np.expm1(-hazards)
