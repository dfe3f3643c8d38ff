"""Cluster near-duplicate documents by the similarity of their bags of word shingles.

1. A single scan computes each document's fingerprint and BagMinHash LSH band keys.
2. Identical bags are deduplicated to their smallest id, so exact duplicates add no further cost.
3. Documents that share a band key become candidates. Only their texts are read again.
4. A first pass verifies a few pairs per candidate and connects the dense clusters. A second pass
   verifies every plausible pair that shares a bucket but not yet a class, so the first pass costs
   no recall. Documents with too many shingles unique to their class skip the second pass.

Every edge comes from a shared band, and buckets are handled the same way regardless of size.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cropledger.execution import join_group_aggregate
from cropledger.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    compute_fingerprints,
    compute_parity_bitmaps,
    weighted_jaccard,
)
from cropledger.llm.batches import map_chunks, counts_to_offsets
from cropledger.llm.bucket_tiles import (
    find_connecting_pairs,
    find_hub_pairs,
    remaining_pairs,
)
from cropledger.llm.frames import (
    select_id_and_text,
    repartition_for_write,
    with_join_hint,
    materialize,
)
from cropledger.operators.graph import connected_components
from cropledger.sources.scratch import staged


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With
    the defaults, that is 3 in a million at the threshold and below 1 in 100 million at 0.85 or more.
    ``block_size`` limits how much of a bucket one task holds and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_size: int = 256


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    bags = Bags.of(texts, similarity.shingle_words)
    keys = compute_band_keys(bags, similarity.bands, similarity.rows)
    buckets = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * similarity.bands, keys.ravel()
    )
    return pa.StructArray.from_arrays(
        [compute_fingerprints(bags), buckets], ["fingerprint", "buckets"]
    )


def _compute_sizes_and_bitmaps(texts: pa.Array, shingle_words: int) -> pa.Array:
    bags = Bags.of(texts, shingle_words)
    return pa.StructArray.from_arrays(
        [bags.sizes, compute_parity_bitmaps(bags)], ["size", "bitmap"]
    )


def _hash_shingle_occurrences(texts: pa.Array, shingle_words: int) -> pa.Array:
    bags = Bags.of(texts, shingle_words)
    return pa.ListArray.from_arrays(
        counts_to_offsets(bags.sizes), bags.occurrences()[1].view(np.int64)
    )


def _compute_jaccard(left: pa.Array, right: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        weighted_jaccard(Bags.of(left, shingle_words), Bags.of(right, shingle_words))
    )


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the shared ``buckets`` and their sizes for each document that has any."""
    entries = unique_docs.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return (
        join_group_aggregate(
            entries, bucket_sizes.filter("bucket_size > 1"), ["bucket"]
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("bucket", "bucket_size")).alias("buckets"))
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""
    for side in ("high", "low"):
        pairs = pairs.join(
            candidates.selectExpr(f"doc_id AS {side}", f"text AS {side}_text"), side
        )
    jaccard_fn = partial(_compute_jaccard, shingle_words=similarity.shingle_words)
    jaccard = map_chunks(jaccard_fn, "double", "high_text", "low_text")
    return (
        pairs.filter(jaccard >= similarity.threshold).select("high", "low").distinct()
    )


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.withColumnRenamed("node", "doc_id")
    class_id = coalesce("component", "doc_id")
    return (
        rows.join(labels, "doc_id", "left")
        .withColumn("class_id", class_id)
        .drop("component")
    )


def _flag_cross_class_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each key's minimum ``class_id`` and whether it spans several classes (``bridges``)."""
    is_cross_class = expr("min(class_id) < max(class_id) AS bridges")
    return rows.groupBy(key).agg(F.min("class_id").alias("class_id"), is_cross_class)


def count_cross_class_occurrences(docs: DataFrame) -> DataFrame:
    """Count, per ``class_id``, the distinct ``occurrences`` that also appear in another class.

    This is an upper bound on the overlap of any cross-class pair. Shared boilerplate can put many
    dissimilar documents in the same bucket, and the bound prunes them without pairwise comparison.
    """
    # A plain explode would make Spark compute the occurrences twice, to skip empty arrays.
    occurrences = docs.select(
        "class_id", explode_outer("occurrences").alias("occurrence")
    ).distinct()
    single_class = (
        _flag_cross_class_keys(occurrences, "occurrence")
        .filter("NOT bridges")
        .selectExpr("class_id", "-1")
    )
    signed_counts = occurrences.selectExpr("class_id", "1 AS sign").union(single_class)
    return signed_counts.groupBy("class_id").agg(F.sum("sign").alias("shareable"))


def _find_cross_class_candidates(
    shared_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return documents sharing a bucket with another class, with ``class_id`` and ``buckets``."""
    members = _with_class_id(shared_buckets, components).select(
        "doc_id", "class_id", inline("buckets")
    )
    cross_class_buckets = (
        _flag_cross_class_keys(members, "bucket").filter("bridges").select("bucket")
    )
    per_document = join_group_aggregate(
        members, cross_class_buckets, ["bucket"]
    ).groupBy("doc_id", "class_id")
    return per_document.agg(collect_list("bucket").alias("buckets"))


def _compute_overlap_bounds(
    cross_class_docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    occurrences = map_chunks(
        partial(_hash_shingle_occurrences, shingle_words=shingle_words),
        "array<bigint>",
        "text",
    )
    texts = candidates.join(cross_class_docs.drop("buckets"), "doc_id")
    return count_cross_class_occurrences(texts.withColumn("occurrences", occurrences))


def _filter_linkable_members(
    cross_class_docs: DataFrame, threshold: float
) -> DataFrame:
    """Prune documents whose overlap bound is too low for a cross-class match.

    A similar pair overlaps in at least a ``threshold`` fraction of each document, and in an even
    larger fraction of the smaller one.
    """
    max_overlap_ratio = (col("shareable") + 1e-6) / greatest("size", lit(1))
    can_be_smaller = (max_overlap_ratio >= 2 * threshold / (1 + threshold)).alias(
        "can_be_smaller"
    )
    return cross_class_docs.filter(max_overlap_ratio >= threshold).select(
        "doc_id", "class_id", can_be_smaller, explode("buckets").alias("bucket")
    )


def _find_duplicate_components(
    texts: DataFrame, unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked document as ``node``, with its smallest connected id as ``component``."""
    pairing_args = similarity.threshold, similarity.block_size
    summary_fn = partial(
        _compute_sizes_and_bitmaps, shingle_words=similarity.shingle_words
    )
    size_and_bitmap = map_chunks(
        summary_fn, "struct<size: bigint, bitmap: binary>", "text"
    )
    with ExitStack() as stack:

        def stage(rows: DataFrame) -> DataFrame:
            return stack.enter_context(staged(rows))

        def repartition_and_stage(rows: DataFrame) -> DataFrame:
            return stage(repartition_for_write(rows, unique_docs))

        shared_buckets = repartition_and_stage(_find_shared_buckets(unique_docs))
        candidates = stage(
            texts.join(with_join_hint(stage(shared_buckets.select("doc_id"))), "doc_id")
            .withColumn("outline", size_and_bitmap)
            .select("doc_id", "text", "outline.*")
        )

        pairs = find_connecting_pairs(
            shared_buckets.select("doc_id", inline("buckets")),
            candidates,
            *pairing_args,
        )
        pairs = pairs.union(find_hub_pairs(shared_buckets)).distinct()
        components = connected_components(
            repartition_and_stage(_verify_pairs(pairs, candidates, similarity))
        )

        cross_class_docs = repartition_and_stage(
            _find_cross_class_candidates(shared_buckets, components)
        )
        overlap_bounds = _compute_overlap_bounds(
            cross_class_docs, candidates, similarity.shingle_words
        )
        with_bounds = join_group_aggregate(
            cross_class_docs.join(candidates, "doc_id"), overlap_bounds, ["class_id"]
        )
        members = repartition_and_stage(
            _filter_linkable_members(with_bounds, similarity.threshold)
        )
        pairs = remaining_pairs(members, candidates, *pairing_args)
        cross_class_edges = repartition_and_stage(
            _verify_pairs(pairs, candidates, similarity)
        )
        return materialize(
            connected_components(cross_class_edges.union(components)),
            "near-duplicate-links",
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer ``doc_id`` and ``class_id``, the smallest id in its cluster.

    Two documents are linked if the similarity of their full texts meets the threshold, and links
    are transitive. Texts are split on whitespace and lowercased. A text shorter than one shingle
    matches only the same words, and all null, empty and blank texts form one class. Duplicate rows
    are preserved. Rows with a null id get a null class. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    sketch = map_chunks(
        partial(_compute_sketches, similarity=similarity),
        "struct<fingerprint: binary, buckets: array<bigint>>",
        "text",
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "sketch.*"), "sketches"
    )
    unique_docs = (
        sketches.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )
    classes = _with_class_id(
        unique_docs, _find_duplicate_components(texts, unique_docs, similarity)
    )
    classes = classes.select("fingerprint", "class_id")
    return join_group_aggregate(sketches, classes, ["fingerprint"], "left").select(
        "doc_id", when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` class, unchanged.

    Rows with the same id are kept or dropped together, and kept rows are deduplicated by id and
    text. Rows with a null id are always kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity, id_col, text_col)
        .groupBy("doc_id")
        .agg(expr("any(doc_id = class_id) AS leads"), count("*").alias("n_rows"))
        .filter("NOT leads OR n_rows > 1")
    )
    duplicate_ids = materialize(
        repartition_for_write(duplicate_ids, docs), "near-duplicates"
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(with_join_hint(ids), docs[id_col] == ids["doc_id"], how)

    repeated_id_rows = join_on_id(duplicate_ids.filter("leads"), "left_semi")
    return join_on_id(duplicate_ids, "left_anti").union(
        repeated_id_rows.dropDuplicates([id_col, text_col])
    )
