"""Queries that run each operator on a full corpus with production parameters. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from tidegate.llm import bpe, quality
from tidegate.llm.corpus import read_corpus
from tidegate.llm.exact_search import exact_top_k, quantize
from tidegate.llm.examples import in_fold
from tidegate.llm.graph_search import build_index, search_index
from tidegate.llm.jaccard_join import similarity_classes
from tidegate.llm.licenses import scan_licenses
from tidegate.llm.packing import pack_documents
from tidegate.llm.sharding import ShardTable, assign_shards
from tidegate.llm.suffix_dedup import remove_repeats
from tidegate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidegate.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tidegate.session import checkpoint_rows

NEIGHBOURS = 20
# Embeddings whose id is a multiple of this are used as query vectors.
QUERY_STRIDE = 20
SHARD_COUNT = 256
END_OF_DOCUMENT = 1
QUALITY_PASS_MARK = 0.7
# (held-out fold, number of folds) for each classifier.
TOXICITY_TEST_FOLD = (0, 5)
QUALITY_TEST_FOLD = (2, 4)


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's approximate nearest neighbours by inner product, using a graph index."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(_is_query()), NEIGHBOURS
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its assigned ``slot`` and ``shard``."""
    table = ShardTable.build(f"shard-{shard_id:05d}" for shard_id in range(SHARD_COUNT))
    return assign_shards(read_corpus(spark, folder, "documents"), table)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    chunks = pack_for_training(read_corpus(spark, folder, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best licence match, if any, and the identifiers of all its matches."""
    scanned = scan_licenses(read_corpus(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "license", "family", "dice", col("matches.license").alias("licenses")
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's exact top-k neighbours by inner product, with embeddings floored to multiples of 1/64."""
    embeddings = read_corpus(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return exact_top_k(embeddings, embeddings.filter(_is_query()), NEIGHBOURS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was ``held_out`` from training."""
    scored = score_toxicity(
        read_corpus(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    held_out = in_fold("doc_id", *TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", size("clauses").alias("n_clauses")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(
        bpe.encode(read_corpus(spark, folder, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        bpe.count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was ``held_out`` from training."""
    docs = read_corpus(spark, folder, "documents")
    ranker = quality_ranker(spark, folder)
    ranked = checkpoint_rows(ranker.add_strength(docs).select("doc_id", "strength"))
    threshold = quality.quantile_threshold(ranked, calibration=ranker.calibration)
    scored = quality.add_predictions(ranked, threshold, QUALITY_PASS_MARK)
    return scored.select(
        "doc_id",
        in_fold("doc_id", *QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_classes(
        read_corpus(spark, folder, "documents"), words=3, similarity=0.9
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return per-document statistics and a digest."""
    deduplicated = remove_repeats(
        read_corpus(spark, folder, "documents").select("doc_id", "text"), length=50
    )
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the corpus, excluding the test fold."""
    labels = read_corpus(spark, folder, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_TEST_FOLD)
    )
    return fit_toxicity(read_corpus(spark, folder, "documents"), labels)


def quality_ranker(spark: SparkSession, folder: str) -> quality.Ranker:
    """Train the quality ranker on the corpus, excluding the test fold."""
    labels = read_corpus(spark, folder, "labels").filter(
        ~in_fold("doc_id", *QUALITY_TEST_FOLD)
    )
    return quality.fit_on_labels(read_corpus(spark, folder, "documents"), labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Encode documents with the production tokenizer and pack their chunks into 2,048-token sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT, window=2048)


def _is_query() -> Column:
    return col("vec_id") % QUERY_STRIDE == 0
