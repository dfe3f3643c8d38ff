"""Exact BM25 search that scores each distinct bag of query terms once.

A score depends only on a document's query term frequencies and its length norm. Duplicates
therefore get the same score, as do texts that differ only in words that appear in no query.

1. A single scan reduces each document to its length and its query term frequencies.
2. Corpus statistics are computed from these bags of words. Each bag is hashed together with its
   norm, and bags with the same hash are compared in full to form equivalence classes.
3. Each task scores its classes against an inverted index of the queries and keeps the top k.
4. Only those classes are expanded into documents, in ascending id order.

Texts are never shuffled. A class contributes at most ``top`` documents to a ranking, so a task
emits at most that many members per class, regardless of class size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from cropledger.llm.batches import (
    iter_text_chunks,
    top_k_per_group,
    counts_to_offsets,
    ranks_within_groups,
    slice_by_size,
)
from cropledger.llm.frames import ascii_lower, select_id_and_text, materialize
from cropledger.llm.query_blocks import iter_query_blocks
from cropledger.sources.scratch import staged_with_figures

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte-level equivalent of TERM_PATTERN: maps separators to spaces and lowercases A-Z.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_BAG_COLUMNS = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_TOP_CLASS_COLUMNS = "score bigint, members array<struct<doc_id: bigint>>"
_MAX_DOC_ID = (1 << 63) - 1
_BYTES_PER_POSTING = 32
_PRODUCTS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters. Scoring uses integer arithmetic so ties are exact on every machine.

    Attributes:
        top: Maximum number of documents returned per query.
        k1_tenths: The term frequency saturation parameter k1, in tenths.
        b_percent: The length normalization parameter b, in percent.
        block_bytes: Size of the inverted index for one query block. Each block requires a corpus
            scan, which is much cheaper than scoring a full block.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 16 << 20

    def norm(self, n_documents: int, n_terms: int) -> Column:
        """Return the length norm in percent, which is 100 for a document of average length."""
        b = self.b_percent
        return expr(
            f"100 - {b} + ({b} * n_terms * {n_documents}) div {max(n_terms, 1)}"
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def idf_weight(n_documents: int, doc_freq: int) -> int:
    """Return the inverse document frequency of a term, in thousandths."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))


@dataclass(frozen=True)
class _QueryIndex:
    """Inverted index from each term to the queries that contain it and its weight in each."""

    query_ids: pa.Array
    offsets: np.ndarray
    queries: np.ndarray
    weights: np.ndarray


def _split_terms(texts: pa.Array) -> pa.Array:
    """Tokenize each text. A leading or trailing separator produces an empty token."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
    texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    return pc.ascii_split_whitespace(texts)


def _build_bags_of_words(texts: pa.Array, vocabulary: pa.Array) -> dict[str, pa.Array]:
    """Return each text's term count, sorted vocabulary ids (``terms``) and their ``counts``."""
    tokenized = _split_terms(texts)
    tokens = tokenized.flatten()
    doc_indices = tokenized.value_parent_indices().to_numpy()
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    vocab_size = len(vocabulary)
    keys, counts = np.unique(
        (doc_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * vocab_size)
    is_term = pc.binary_length(tokens).to_numpy() > 0
    return {
        "n_terms": pa.array(np.bincount(doc_indices[is_term], minlength=len(texts))),
        "terms": pa.ListArray.from_arrays(
            offsets, (keys % vocab_size).astype(np.int32)
        ),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
    ):
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **_build_bags_of_words(chunk["text"], vocabulary),
            }
        )


def group_identical_bags(bags: DataFrame, top: int) -> DataFrame:
    """Group by ``norm``, ``terms`` and ``counts``, keeping the ``top`` smallest ids as ``members``.

    The hash comes first in the grouping key, so it resolves almost all comparisons. The full bag
    is also part of the key, so hash collisions do not merge different bags.
    """
    bag_cols = ["norm", "terms", "counts"]
    window = Window.partitionBy("bag_hash", *bag_cols).orderBy(asc_nulls_last("doc_id"))
    return (
        bags.withColumn("bag_hash", xxhash64(*bag_cols))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top)
        .groupBy("bag_hash", *bag_cols)
        .agg(
            coalesce(F.min("doc_id"), lit(_MAX_DOC_ID)).alias("first_id"),
            collect_list(struct("doc_id")).alias("members"),
        )
        .drop("bag_hash")
    )


def _compute_scores(
    classes: pa.RecordBatch, index: _QueryIndex, ranking: BM25Config
) -> np.ndarray:
    """Return a score matrix with one row per class and one column per query."""
    terms, counts = (classes[name].flatten().to_numpy() for name in ("terms", "counts"))
    class_indices = np.repeat(
        np.arange(len(classes)), classes["terms"].value_lengths().to_numpy()
    )
    impacts = ranking.impacts(
        counts.astype(np.int64), classes["norm"].to_numpy()[class_indices]
    )
    n_postings = index.offsets[terms + 1] - index.offsets[terms]
    postings = np.repeat(index.offsets[terms], n_postings) + ranks_within_groups(
        n_postings
    )
    flat_indices = (
        np.repeat(class_indices * len(index.query_ids), n_postings)
        + index.queries[postings]
    )
    scores = np.zeros((len(classes), len(index.query_ids)), np.int64)
    np.add.at(
        scores.reshape(-1),
        flat_indices,
        np.repeat(impacts, n_postings) * index.weights[postings],
    )
    return scores


def _split_batch(
    classes: pa.RecordBatch, index: _QueryIndex
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks whose postings and scores fit in a few megabytes."""
    terms = classes["terms"]
    posting_offsets = counts_to_offsets(
        np.diff(index.offsets)[terms.flatten().to_numpy()]
    )
    n_postings = np.diff(
        posting_offsets[counts_to_offsets(terms.value_lengths().to_numpy())]
    )
    return (
        classes[rows]
        for rows in slice_by_size(n_postings + len(index.query_ids), _PRODUCTS_PER_STEP)
    )


def _prune_to_top_k(
    candidates: list[pa.RecordBatch], top: int, min_scores: np.ndarray
) -> pa.RecordBatch:
    """Keep the ``top`` classes per query, raising ``min_scores`` in place to any k-th best score."""
    classes = pa.concat_batches(candidates)
    query, score, first_id = (
        classes[name].to_numpy() for name in ("query", "score", "first_id")
    )
    top_rows, ranks = top_k_per_group(query, (-score, first_id), top)
    kth_rows = top_rows[ranks == top - 1]
    min_scores[query[kth_rows]] = score[kth_rows]
    return classes.take(top_rows)


def _select_top_classes(
    batches: Iterator[pa.RecordBatch], index: _QueryIndex, ranking: BM25Config
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top classes in a partition, ranked by score and then smallest member id.

    The smallest id ranks first within its class, so these classes contain the top documents.
    """
    candidates = []
    n_new = 0
    min_scores = np.ones(len(index.query_ids), np.int64)
    for classes in (chunk for batch in batches for chunk in _split_batch(batch, index)):
        scores = _compute_scores(classes, index, ranking)
        rows, queries = np.nonzero(scores >= min_scores)
        if len(rows):
            hits = {name: classes[name].take(rows) for name in ("first_id", "members")}
            hits |= {"query": queries, "score": scores[rows, queries]}
            candidates.append(pa.record_batch(hits))
            n_new += len(rows)
        if n_new >= ranking.top * len(min_scores):
            candidates = [_prune_to_top_k(candidates, ranking.top, min_scores)]
            n_new = 0
    if candidates:
        top_classes = _prune_to_top_k(candidates, ranking.top, min_scores)
        query_ids = index.query_ids.take(top_classes["query"])
        yield top_classes.select(["score", "members"]).add_column(
            0, "query_id", query_ids
        )


def _rank_members(top_classes: DataFrame, top: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        top_classes.select("query_id", "score", inline("members"))
        .select("query_id", row_number().over(window).alias("rank"), "doc_id", "score")
        .filter(col("rank") <= top)
    )


def _build_query_index(
    block: pa.RecordBatch, term_ids: np.ndarray, weights: np.ndarray
) -> _QueryIndex:
    """Build a block's inverted index. ``term_ids`` holds its vocabulary ids in query order."""
    queries = np.repeat(
        np.arange(len(block)), block["terms"].value_lengths().to_numpy()
    )
    weights = block["terms"].flatten().field("count").to_numpy() * weights[term_ids]
    order = np.argsort(term_ids)
    offsets = counts_to_offsets(np.bincount(term_ids))
    return _QueryIndex(block["query_id"], offsets, queries[order], weights[order])


def _compute_term_weights(
    bags: DataFrame, n_documents: int, vocabulary_size: int
) -> np.ndarray:
    weights = np.zeros(vocabulary_size, np.int64)
    doc_freqs = bags.select(explode("terms").alias("term")).groupBy("term").count()
    for term, count in doc_freqs.collect():
        weights[term] = idf_weight(n_documents, count)
    return weights


def _search_block(
    texts: DataFrame,
    block: pa.RecordBatch,
    query_id_field: StructField,
    ranking: BM25Config,
) -> DataFrame:
    encoded = block["terms"].flatten().field("term").dictionary_encode()
    term_counts = texts.mapInArrow(
        partial(_count_terms, vocabulary=encoded.dictionary), _BAG_COLUMNS
    )
    metrics = {"n_documents": count_if(col("n_terms") > 0), "n_terms": F.sum("n_terms")}
    with staged_with_figures(term_counts, **metrics) as (bags, stats):
        weights = _compute_term_weights(
            bags, stats.n_documents, len(encoded.dictionary)
        )
        index = _build_query_index(block, encoded.indices.to_numpy(), weights)
        with_norm = bags.withColumn(
            "norm", ranking.norm(stats.n_documents, stats.n_terms or 0)
        )
        top_classes = group_identical_bags(
            with_norm.filter("size(terms) > 0"), ranking.top
        ).mapInArrow(
            partial(_select_top_classes, index=index, ranking=ranking),
            StructType([query_id_field, *StructType.fromDDL(_TOP_CLASS_COLUMNS)]),
        )
        return materialize(_rank_members(top_classes, ranking.top), "rankings")


def search(
    docs: DataFrame,
    queries: DataFrame,
    ranking: BM25Config = BM25Config(),
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "query_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Return each query's top hits: ``query_id``, 1-based ``rank``, integer ``doc_id``, ``score``.

    The score is the sum of weight times impact over the query's terms, including repeats. Only
    positive scores are hits, and ties are broken by ascending id, nulls last. Texts are never
    truncated.

    Documents that are null or have no terms are excluded from the corpus statistics, and such
    queries have no hits. Duplicate documents are counted and ranked once per occurrence. Queries
    are deduplicated, and different texts with the same id (including null) are merged into one
    query. Other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_id_and_text(docs, id_col, text_col).select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    query_texts = (
        select_id_and_text(queries, query_id_col, query_text_col)
        .toDF("query_id", "text")
        .distinct()
    )
    terms = regexp_extract_all(
        ascii_lower(make_valid_utf8("text")), lit(TERM_PATTERN), 0
    )
    query_bags = (
        query_texts.select("query_id", explode(terms).alias("term"))
        .groupBy("query_id", "term")
        .count()
        .groupBy("query_id")
        .agg(collect_list(struct("term", "count")).alias("terms"))
    )
    size_bytes = octet_length(array_join("terms.term", "")) + _BYTES_PER_POSTING * size(
        "terms"
    )
    rankings = [
        _search_block(texts, block, query_bags.schema["query_id"], ranking)
        for block in iter_query_blocks(query_bags, size_bytes, ranking.block_bytes)
    ]
    empty_result = query_texts.limit(0).selectExpr(
        "query_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    )
    return reduce(DataFrame.union, rankings, empty_result)
