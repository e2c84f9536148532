"""Cluster documents with an exact Jaccard similarity self-join on their word shingles.

1. Order shingles by corpus frequency and deduplicate identical sets.
2. Group sets by landmark. Sets that match their leader form a cluster: a group that is already known to be connected.
3. Probe the prefix index with block skipping to generate candidate pairs of groups, never pairs of documents.
4. Merge two clusters with a single comparison if their leaders match. Split the remaining group pairs into tiles of
   bounded size, where each set's overlaps are derived from those of a similar set. Each tile emits a spanning forest.

As a result, shuffle volume for a group of near-duplicates scales with its size rather than its number of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tidegate.llm.arrays import flatten, sizes_to_parent_indices, runs
from tidegate.llm.runtime import (
    ScratchDirectory,
    prepare,
    compute_task_count,
    get_unique_column_name,
)
from tidegate.llm.set_relations import (
    JaccardThreshold,
    derive_overlaps,
    min_reachable_ids,
    probe_inverted_lists,
)
from tidegate.llm.shingle_order import build_ordered_shingle_sets
from tidegate.operators.components import find_connected_components
from tidegate.operators.groups import attach
from tidegate.session import checkpoint_rows

# Per-set overhead added to the token count, so that the tile weight also bounds the number of sets in a tile.
_SET_WEIGHT = 256
_ENTRIES_PER_TASK = 500_000
_LIST_KEY = np.dtype([("token", "i8"), ("slice", "i8")])


def similarity_classes(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    block_bytes: int = 8 << 20,
    tile_weight: int = 250_000,
    list_length: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each input row.

    Text is split on ASCII whitespace, and A-Z are lowercased. Its shingle set holds the distinct n-grams of ``words``
    words, or a single shingle if the text is shorter. Two documents are linked if their Jaccard similarity is at least
    ``similarity``. Shingles are compared by 58-bit hashes; there is no other approximation and no cap on candidates.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This evaluates every pair in a
    cluster, which is quadratic in the cluster size. ``block_bytes``, ``tile_weight`` and ``list_length`` are per-task
    limits on text size, token count and posting list length, respectively, and do not affect the result.

    Text that is null or has no words yields an empty set and no links. Rows that share an id form a single node with
    the links of all their texts. A row with a null id has no links and a null ``component_id``.
    """
    if words < 1:
        raise ValueError(f"a shingle has at least one word, got {words}")
    spark = prepare(docs.sparkSession)
    threshold = JaccardThreshold.of(similarity)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), coalesce(text, lit("")).alias("text")
    )
    with ScratchDirectory(spark) as scratch:
        all_sets = scratch.table(
            build_ordered_shingle_sets(texts, words, threshold, block_bytes)
        )
        joinable = all_sets.filter(col("fingerprint").isNotNull())
        sets = scratch.table(
            _group_similar_sets(scratch.table(_deduplicate_sets(joinable)), threshold)
        )
        groups = scratch.table(_summarize_groups(sets, tile_weight))
        candidates = _probe_index(
            scratch.table(_build_prefix_index(sets)), threshold, list_length
        )
        pairs = scratch.table(_build_group_pairs(candidates, groups, threshold))
        pairs_to_verify = pairs if count_links else pairs.filter(~col("connected"))
        matches = scratch.table(_join_tiles(sets, pairs_to_verify, threshold))

        members = attach(
            joinable.select("fingerprint", "doc_id"),
            sets.select("fingerprint", "node"),
            ["fingerprint"],
        )
        edges = matches.select("node", "lowest").union(
            pairs.filter("connected").select("one.node", "other.node")
        )
        roots = find_connected_components(
            edges.union(members.select("doc_id", "node")), "node", "lowest"
        )
        components = all_sets.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        columns = [
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        ]
        if count_links:
            link_counts = matches.select("fingerprint", "links").union(
                sets.select("fingerprint", col("copies") - 1)
            )
            degrees = link_counts.groupBy("fingerprint").agg(
                F.sum("links").alias("n_links")
            )
            components = attach(components, degrees, ["fingerprint"], "left").fillna(
                0, "n_links"
            )
            columns.append("n_links")
        return checkpoint_rows(components.select(*columns))


def deduplicate_by_component(
    docs: DataFrame, components: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep documents whose id is null or equals their ``component_id``, with all columns. Drop duplicate rows."""
    duplicate_id_col = get_unique_column_name(docs, "_dropped")
    hash_col = get_unique_column_name(docs, "_digest")
    duplicate_ids = components.filter("doc_id != component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    canonical_docs = docs.join(
        duplicate_ids, col(key) == col(duplicate_id_col), "left_anti"
    )
    return (
        canonical_docs.withColumn(hash_col, xxhash64(text))
        .dropDuplicates([key, hash_col])
        .drop(hash_col)
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    agg_exprs = [
        first(name).alias(name)
        for name in ("size", "tokens", "prefix", "landmark", "oddness")
    ]
    return sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies"), *agg_exprs
    )


def _are_similar(one: Column, other: Column, threshold: JaccardThreshold) -> Column:
    overlap = size(array_intersect(one["tokens"], other["tokens"])).cast("long")
    return threshold.is_met(overlap, one["size"], other["size"])


def _leader() -> Column:
    return min_by(
        struct("node", "size", "tokens"), struct("oddness", "node", "fingerprint")
    ).alias("leader")


def _group_similar_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Add ``group``: ``2 * landmark``, plus 1 for sets that match the leader. Those sets also inherit its ``node``."""
    with_leader = attach(sets, sets.groupBy("landmark").agg(_leader()), ["landmark"])
    flagged = with_leader.withColumn(
        "follows", _are_similar(struct("size", "tokens"), col("leader"), threshold)
    )
    return flagged.withColumns(
        {
            "group": expr("2 * landmark + int(follows)"),
            "node": expr("if(follows, leader.node, node)"),
        }
    ).drop("leader", "follows", "landmark")


def _summarize_groups(sets: DataFrame, tile_weight: int) -> DataFrame:
    num_tiles = least(
        ceil(F.sum(size("tokens") + _SET_WEIGHT) / tile_weight), count("*")
    )
    return sets.groupBy("group").agg(
        _leader(), num_tiles.alias("tiles"), F.min("size").alias("smallest")
    )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Return the minimum ``position`` of each prefix ``token`` per ``group`` and set ``size``."""
    singleton_count = (col("size") - size("tokens")).alias("lone")
    prefixes = sets.select(
        "group", "size", singleton_count, F.slice("tokens", 1, "prefix").alias("head")
    )
    entries = prefixes.select(
        "group", "size", "lone", posexplode("head").alias("place", "token")
    )
    return entries.groupBy("token", "group", "size").agg(
        F.min(expr("lone + place")).alias("position")
    )


def _probe_index(
    entries: DataFrame, threshold: JaccardThreshold, list_length: int
) -> DataFrame:
    """Return the candidate group pairs that may contain a link, with ``one`` less than ``other``.

    Long posting lists are split into slices. Each entry is indexed in one slice and probes all of them.
    """

    def probe_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("token", "slice", "size", "position")]
        )
        cols = {name: table[name].to_numpy() for name in table.column_names}
        list_ids = sizes_to_parent_indices(
            runs(np.rec.fromarrays([cols["token"], cols["slice"]], _LIST_KEY))[1]
        )
        groups, codes = np.unique(cols["group"], return_inverse=True)
        pair_ids = np.zeros(0, np.int64)
        for probes, hits in probe_inverted_lists(
            list_ids, cols["size"], cols["position"], cols["at_home"], threshold
        ):
            left, right = codes[probes], codes[hits]
            pair_ids = np.union1d(
                pair_ids,
                (np.minimum(left, right) * len(groups) + np.maximum(left, right))[
                    left != right
                ],
            )
        return pa.table(
            {
                "one": groups[pair_ids // len(groups)],
                "other": groups[pair_ids % len(groups)],
            }
        )

    token_stats = entries.groupBy("token").agg(
        ceil(count("*") / list_length).alias("slices"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    num_buckets = compute_task_count(
        entries.sparkSession, entries.count(), _ENTRIES_PER_TASK
    )
    multi_group_entries = attach(entries, token_stats.filter("mixed"), ["token"])
    sliced = multi_group_entries.withColumn(
        "slice", explode(expr("sequence(0, slices - 1)"))
    )
    is_indexed = (col("slice") == pmod(xxhash64("group", "size"), "slices")).alias(
        "at_home"
    )
    bucket = (
        pmod(xxhash64("token", "slice"), lit(num_buckets)).cast("int").alias("bucket")
    )
    partitioned = sliced.select(
        *entries.columns, "slice", is_indexed, bucket
    ).repartitionById(num_buckets, "bucket")
    return (
        partitioned.groupBy("bucket")
        .applyInArrow(probe_bucket, "one long, other long")
        .distinct()
    )


def _build_group_pairs(
    candidates: DataFrame, groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return candidate pairs and self-pairs with group summaries, flagging those ``connected`` via their leaders."""
    summary = struct("group", "tiles", "smallest", "leader.node")
    is_cluster = col("group") % 2 == 1
    cluster_leader = when(is_cluster, col("leader"))
    for side in ("one", "other"):
        group_summaries = groups.select(
            "group", summary.alias(side), cluster_leader.alias(f"{side}_leader")
        )
        candidates = (
            candidates.withColumnRenamed(side, "group")
            .join(group_summaries, "group")
            .drop("group")
        )
    connected = coalesce(
        _are_similar(col("one_leader"), col("other_leader"), threshold), lit(False)
    )
    self_pairs = groups.select(summary, summary, is_cluster)
    return candidates.select("one", "other", connected.alias("connected")).union(
        self_pairs
    )


def _join_tiles(
    sets: DataFrame, pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the link count and ``lowest`` reachable node for each linked set in each tile pair."""

    def join_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("oddness", "ascending")])
        sizes, copies, nodes, sides = (
            table[name].to_numpy() for name in ("size", "copies", "node", "side")
        )
        (tokens, counts), split = flatten(table["tokens"]), np.count_nonzero(sides == 0)
        adjacency = np.zeros((split, len(sides) - split), bool)
        if adjacency.size:
            overlaps = derive_overlaps(
                *zip(
                    np.split(tokens, [counts[:split].sum()]), np.split(counts, [split])
                )
            )
            set_ids = (
                table["fingerprint"]
                .combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
            )
            adjacency = threshold.is_met(overlaps, sizes[:split, None], sizes[split:])
            adjacency &= set_ids[:split, None] != set_ids[split:]
        pair_key = table["meeting"][0].as_py()
        # A tile paired with itself appears on both sides, so count its links on one side only.
        links = np.concatenate(
            [
                adjacency @ copies[split:],
                copies[:split] @ adjacency * (pair_key[:2] != pair_key[2:]),
            ]
        )
        result_cols = {
            "node": nodes,
            "lowest": min_reachable_ids(adjacency, nodes),
            "links": links,
        }
        return pa.table({"fingerprint": table["fingerprint"], **result_cols}).filter(
            links > 0
        )

    pair_sides = pairs.selectExpr(
        "stack(2, 0, one, other, 1, other, one) AS (side, own, partner)"
    )
    can_link = threshold.is_met(
        size("tokens").cast("long"), col("size"), col("partner.smallest")
    )
    candidate_sets = sets.join(
        pair_sides, (col("group") == col("own.group")) & can_link
    )
    replicated = candidate_sets.withColumn(
        "partner_tile", explode(expr("sequence(0, partner.tiles - 1)"))
    )
    tile_key = array("own.group", pmod(xxhash64("fingerprint"), "own.tiles"))
    partner_key = array("partner.group", "partner_tile")
    in_order = when(col("side") == 0, tile_key <= partner_key).otherwise(
        partner_key <= tile_key
    )
    pair_key = concat(
        least(tile_key, partner_key), greatest(tile_key, partner_key)
    ).alias("meeting")
    tiles = replicated.filter(in_order).select(
        pair_key, "side", "fingerprint", "node", "copies", "size", "oddness", "tokens"
    )
    return tiles.groupBy("meeting").applyInArrow(
        join_tile_pair, "fingerprint binary, node long, lowest long, links long"
    )
