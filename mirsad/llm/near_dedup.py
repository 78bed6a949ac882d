"""Near-duplicate clustering using BagMinHash LSH and exact comparison of shingle bags.

Two texts are connected by an edge if they share an LSH band and their weighted Jaccard similarity meets the threshold.
The clusters are exactly the connected components of this graph, computed without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared only with the bucket's hub, its most central member. This connects a group of near
   duplicates of any size with a linear number of comparisons.
3. For buckets that still span several components, an exact prefix filter on the members' rarest shingles generates
   cross-component candidate pairs, and only those are compared. This prunes the many documents that merely share
   a passage without ever pairing them.
4. Shingles that would still generate many pairs are salted into small groups (lanes) that widen on each iteration.
   Every edge found eliminates candidates, so a sparsely connected group has shrunk before all pairs are considered.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.columns import or_empty
from mirsad.llm.bag_minhash import (
    band_keys,
    parity_bitmap,
    shingle_bag,
    signatures,
    weighted_jaccard,
)
from mirsad.llm.checkpoints import checkpoint, checkpoint_result
from mirsad.llm.columns import deterministic_uniform, unpack_row, pack_row
from mirsad.operators.components import connected_components
from mirsad.operators.relational import lookup_join, prefilter_by_keys

_TEXTS_SIGNED_AT_ONCE = 48
_BITMAP_WORDS = 16
_FIRST_LANE_WIDTH = 64
_WIDENING = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** bands``. With the defaults,
    this false negative rate is 3 in a million at the threshold and below 1 in 10 ** 13 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 42
    band_width: int = 6


def _text_digest() -> Column:
    return F.unhex(F.md5(or_empty("text"))).alias("digest")


def _compute_lsh_buckets(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of a text's ``weight`` (its shingle count) and its LSH ``buckets``, one per band."""

    @F.arrow_udf("weight long, buckets array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        weights, buckets = [], []
        for batch in batched(texts, _TEXTS_SIGNED_AT_ONCE):
            bags = [
                shingle_bag(value.as_py(), similarity.shingle_words) for value in batch
            ]
            weights += [counts.sum() for _, counts in bags]
            buckets += list(
                band_keys(
                    signatures(bags, similarity.bands * similarity.band_width),
                    similarity.bands,
                )
            )
        columns = pa.array(weights, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(columns, ["weight", "buckets"])

    return compute_buckets(text)


def _shingle_bag(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a text's shingle bag as a struct of ``shingle``, ``count`` and ``bitmap`` arrays."""
    field_names = ("shingle", "count", "bitmap")

    @F.arrow_udf(", ".join(f"{name} array<long>" for name in field_names))
    def compute_bags(texts: pa.Array) -> pa.Array:
        bags = (shingle_bag(value.as_py(), similarity.shingle_words) for value in texts)
        rows = [(*bag, parity_bitmap(bag, _BITMAP_WORDS)) for bag in bags]
        columns = (
            [row[index].view(np.int64) for row in rows]
            for index in range(len(field_names))
        )
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.list_(pa.int64())) for column in columns], field_names
        )

    return compute_bags(text)


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact weighted Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_bag = lru_cache(maxsize=4)(
            partial(shingle_bag, width=similarity.shingle_words)
        )
        scores = [
            weighted_jaccard(get_bag(left.as_py()), get_bag(right.as_py()))
            for left, right in zip(left_texts, right_texts)
        ]
        return pa.array(np.array(scores) >= similarity.threshold)

    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["node"]),
        texts.toDF("other", "other_text"),
        ["other"],
    )
    return checkpoint(
        text_pairs.filter(is_similar("text", "other_text")).select(*pairs.columns),
        "links",
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, with the bucket ``size``, excluding singleton buckets."""
    members = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    sizes = checkpoint(sizes, "bucket-sizes")
    return checkpoint(
        prefilter_by_keys(members, sizes, "bucket").join(sizes, "bucket"), "members"
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the text of every node that shares a bucket. Most other texts are filtered out before the shuffle."""
    candidates = checkpoint(
        nodes.join(members, "node", "left_semi").select("node", "digest"), "wanted"
    )
    distinct_texts = prefilter_by_keys(
        texts.select("digest", "text"), candidates, "digest"
    ).dropDuplicates(["digest"])
    return checkpoint(
        distinct_texts.join(candidates, "digest").select("node", "text"), "texts"
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair the members of each bucket with its ``hub``, the member with the largest sum of bucket sizes."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    hub_priority = F.struct("centrality", (-F.col("weight")).alias("lightness"), "node")
    hubs = (
        lookup_join(members, centrality, ["node"])
        .groupBy("bucket")
        .agg(F.max(hub_priority).alias("hub"))
    )
    hub_pairs = lookup_join(members, hubs, ["bucket"]).filter(
        F.col("node") != F.col("hub.node")
    )
    return checkpoint(hub_pairs.select("bucket", "node", "weight", "hub"), "spokes")


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the two-column ``labels`` lookup table, leaving unmatched values unchanged."""
    relabelled = lookup_join(rows, labels.toDF(column, "label"), [column], "left")
    return relabelled.withColumn(column, F.coalesce("label", column)).select(
        *rows.columns
    )


def _hub_components(
    hub_pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``component`` to each ``node`` in ``texts`` by comparing bucket members with their hubs."""
    weights = "weight", -F.col("hub.lightness")
    candidates = hub_pairs.filter(
        F.least(*weights) / F.greatest(*weights) >= similarity.threshold
    )
    edges = _verified(
        candidates.select("node", F.col("hub.node").alias("other"), "hub").distinct(),
        texts,
        similarity,
    )
    # Contract each node into its best hub first, leaving few edges for the slower connected components algorithm.
    best_hubs = checkpoint(
        edges.groupBy("node").agg(F.max("hub")["node"].alias("leader")), "leaders"
    )
    hub_edges = _relabel(
        _relabel(edges.drop("hub"), "node", best_hubs), "other", best_hubs
    )
    initial_components = _relabel(
        texts.select("node", F.col("node").alias("component")), "component", best_hubs
    )
    return checkpoint(
        _relabel(initial_components, "component", connected_components(hub_edges)),
        "components",
    )


def _filter_cross_component(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the rows whose key occurs in more than one component, joined with the per-key ``aggregates``."""
    key_stats = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("mixed"), *aggregates
    )
    return lookup_join(rows, key_stats.filter("mixed").drop("mixed"), [key])


def _get_unresolved_bags(
    hub_pairs: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute shingle bags for the members of buckets that span more than one component."""
    unresolved_members = _filter_cross_component(
        lookup_join(hub_pairs.drop("hub"), components, ["node"]), "bucket"
    )
    unresolved_texts = texts.join(
        unresolved_members.select("node", "weight", "component").distinct(), "node"
    )
    bags = unresolved_texts.select(
        "node",
        "weight",
        "component",
        _shingle_bag(F.col("text"), similarity).alias("bag"),
    )
    return checkpoint(bags.select("node", "weight", "component", "bag.*"), "bags")


def _build_prefixes(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bag's prefix: every ``shingle`` that could be the rarest one shared across a cross-component edge.

    Based on Xiao et al., "Efficient similarity joins for near duplicate detection" (WWW 2008). An edge requires an
    overlap of ``t / (1 + t)`` times the combined weight. The overlap contains only shingles at least as frequent as
    the rarest shared one, so each shingle gives an upper bound (``heaviest``) on the weight of a matching text.
    """
    shingles = bags.select(
        "node", "weight", "component", F.inline(F.arrays_zip("shingle", "count"))
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    max_partner_weight = F.ceil(
        F.col("overlap") * (1 + 1 / similarity.threshold)
    ) - F.col("weight")
    prefixes = (
        _filter_cross_component(shingles, "shingle", F.count("*").alias("texts"))
        .withColumn("overlap", F.sum("count").over(frequency_window))
        .filter(F.col("overlap") / F.col("weight") >= similarity.threshold)
        .select(
            "shingle",
            "node",
            "component",
            "weight",
            max_partner_weight.alias("heaviest"),
        )
    )
    return checkpoint(prefixes, "prefixes")


def _filter_active_prefixes(prefixes: DataFrame, lane_width: int) -> DataFrame:
    """Return the prefixes that can still match, with each shingle's ``largest`` component and number of ``lanes``.

    Each lane (salt bucket) holds about ``lane_width`` members from outside the largest component.
    """
    cross_component = _filter_cross_component(
        prefixes, "shingle", F.min("weight").alias("lightest")
    )
    viable = checkpoint(
        cross_component.filter(F.col("lightest") <= F.col("heaviest")).drop("lightest"),
        "viable-prefixes",
    )
    largest = F.max(F.struct("count", "component"))
    num_lanes = F.ceil((F.sum("count") - largest["count"]) / lane_width)
    component_sizes = viable.groupBy("shingle", "component").count()
    shingle_stats = component_sizes.groupBy("shingle").agg(
        largest["component"].alias("largest"), num_lanes.alias("lanes")
    )
    return checkpoint(
        lookup_join(viable, shingle_stats.filter(F.col("lanes") > 0), ["shingle"]),
        "open-prefixes",
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, bags: DataFrame, threshold: float, seed: int
) -> DataFrame:
    """Return the cross-component pairs that share a shingle and lane and pass the weight and bitmap filters.

    A shingle's largest component is never joined with itself.
    """
    members = lookup_join(prefixes, bags.select("node", "bitmap"), ["node"])
    members = members.withColumn(
        "lane", F.floor(deterministic_uniform(F.lit(seed), "node") * F.col("lanes"))
    )
    member_struct = F.struct("node", "component", "weight", "heaviest", "bitmap")
    partner = F.col("partner")
    xor_words = (
        F.col("bitmap")[index].bitwiseXOR(partner["bitmap"][index])
        for index in range(_BITMAP_WORDS)
    )
    max_hamming_distance = F.ceil(
        (F.col("weight") + partner["weight"]) * (1 - threshold) / (1 + threshold)
    )
    return (
        members.filter(F.col("component") != F.col("largest"))
        .join(
            members.select("shingle", "lane", member_struct.alias("partner")),
            ["shingle", "lane"],
        )
        .filter(
            (partner["component"] == F.col("largest"))
            | (partner["component"] < F.col("component"))
        )
        .filter(
            (partner["weight"] <= F.col("heaviest"))
            & (F.col("weight") <= partner["heaviest"])
        )
        .filter(sum(map(F.bit_count, xor_words)) <= max_hamming_distance)
        .select(
            "node",
            partner["node"].alias("other"),
            "component",
            partner["component"].alias("other_component"),
        )
        .distinct()
    )


def _merge_linked_components(
    components: DataFrame,
    bags: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Iteratively merge components connected by an edge, widening the lanes until every shingle has a single lane."""
    prefixes = _build_prefixes(bags, similarity)
    lane_width = _FIRST_LANE_WIDTH
    while True:
        active_prefixes = _filter_active_prefixes(prefixes, lane_width)
        edges = _verified(
            _generate_candidate_pairs(
                active_prefixes, bags, similarity.threshold, seed=lane_width
            ),
            texts,
            similarity,
        )
        merged_labels = connected_components(
            edges.select("component", "other_component")
        )
        components = _relabel(components, "component", merged_labels)
        if active_prefixes.filter(F.col("lanes") > 1).isEmpty():
            return components
        prefixes = checkpoint(
            _relabel(
                active_prefixes.select(prefixes.columns), "component", merged_labels
            ),
            "prefixes",
        )
        lane_width *= _WIDENING


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each distinct ``digest`` to its cluster representative (``keeper``), the minimum (``doc_id``, digest)."""
    texts = docs.select(
        "doc_id", _text_digest(), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    nodes = (
        texts.select(
            "doc_id",
            "digest",
            _compute_lsh_buckets(F.col("text"), similarity).alias("signed"),
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signed").alias("signed"))
        .select(
            "digest",
            "doc_id",
            "signed.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    nodes = checkpoint(nodes, "signatures")
    members = _shared_buckets(nodes)
    texts = _get_candidate_texts(members, nodes, texts)
    hub_pairs = _pair_with_hubs(members)
    components = _hub_components(hub_pairs, texts, similarity)
    components = _merge_linked_components(
        components,
        _get_unresolved_bags(hub_pairs, components, texts, similarity),
        texts,
        similarity,
    )

    nodes = nodes.select(
        "node",
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest").alias(
            "keeper"
        ),
    )
    labelled_nodes = checkpoint(components.join(nodes, "node"), "linked")
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("keeper").alias("least")
    )
    clusters = nodes.join(
        lookup_join(labelled_nodes, representatives, ["component"]).select(
            "node", "least"
        ),
        "node",
        "left",
    )
    return clusters.select(
        "keeper.digest",
        F.coalesce("least", "keeper").dropFields("nameless").alias("keeper"),
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add a ``class_id`` column holding the minimum ``doc_id`` of each row's near-duplicate cluster.

    Words are split on ASCII whitespace and lowercased. A text shorter than one shingle matches only texts with the
    same words, so null, empty and blank texts form a single cluster. Duplicate rows are preserved and share a
    cluster. Rows with a null id are included, and a cluster containing only such rows has a null ``class_id``.
    """
    clusters = checkpoint_result(
        docs.sparkSession, "classes", lambda: _cluster_texts(docs, similarity)
    )
    clusters = clusters.select("digest", F.col("keeper.doc_id").alias("class_id"))
    return unpack_row(
        docs.select(pack_row(docs), _text_digest()).join(clusters, "digest"), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` cluster, choosing the minimum id with nulls last."""
    clusters = checkpoint_result(
        docs.sparkSession, "classes", lambda: _cluster_texts(docs, similarity)
    )
    representatives = clusters.filter(F.col("digest") == F.col("keeper.digest")).select(
        "keeper"
    )
    distinct_docs = docs.select(
        pack_row(docs), F.struct("doc_id", _text_digest()).alias("keeper")
    ).dropDuplicates(["keeper"])
    return unpack_row(distinct_docs.join(representatives, "keeper", "left_semi"))
