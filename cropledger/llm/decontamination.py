"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity even if one contains the other.
As in LSH Ensemble (Zhu et al.), items are therefore partitioned by size, and each partition
converts the containment threshold into its own Jaccard bound. Documents are split into windows the
size of the partition's largest item, and the partition uses as many hash functions as that bound
requires. An item whose MinHash matches any window's is then verified against the whole document.

An item with fewer words than the shingle size is treated as a single shorter shingle. These items
get one partition per length, and documents are also shingled at each of those lengths.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, octet_length, pmod, xxhash64

from cropledger.llm.batches import (
    iter_text_chunks,
    counts_to_offsets,
    ranks_within_groups,
)
from cropledger.llm.frames import (
    select_id_and_text,
    with_join_hint,
    or_empty,
    materialize,
)
from cropledger.llm.shingles import (
    TextHashes,
    hash_alphanumeric_tokens,
    mix64,
    hash_shingles,
)
from cropledger.sources.scratch import staged

_PRESENCE_BITS = 22
_INDEX_BYTES_PER_ITEM = 1024

# Pairs of (document index within its chunk, candidate item indices within their block).
_Candidates = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold and search settings for contamination detection.

    ``miss_rate`` bounds the false negative probability for an item exactly at the threshold,
    wherever its shingles occur in the document. The benchmark is indexed in blocks of about
    ``block_bytes``, which limits the broadcast size; each block costs one scan of the documents.
    Increase ``min_words`` to skip items, such as bare answers, that occur in clean text by chance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 64 << 20
    min_words: int = 1


@dataclass(frozen=True)
class _IndexPartition:
    """Index of similarly sized items, mapping sorted MinHash values (``minima``) to ``items``."""

    shingle_words: int
    window: int
    multipliers: np.ndarray
    minima: np.ndarray
    items: np.ndarray
    presence: np.ndarray

    def candidates(self, shingles: np.ndarray, counts: np.ndarray) -> _Candidates:
        """Yield the document index and a view of the matching items for each window MinHash hit."""
        n_windows = -(-counts // self.window)
        doc_indices = np.repeat(np.arange(len(counts)), n_windows)
        window_starts = (
            counts_to_offsets(counts)[doc_indices]
            + ranks_within_groups(n_windows) * self.window
        )
        for multiplier in self.multipliers:
            minhashes = np.minimum.reduceat(shingles * multiplier, window_starts)
            candidate_windows = np.flatnonzero(self.presence[_presence_slot(minhashes)])
            starts = np.searchsorted(self.minima, minhashes[candidate_windows], "left")
            stops = np.searchsorted(self.minima, minhashes[candidate_windows], "right")
            matches = np.column_stack([doc_indices[candidate_windows], starts, stops])[
                starts < stops
            ]
            for doc_idx, start, stop in set(map(tuple, matches.tolist())):
                yield doc_idx, self.items[start:stop]


@dataclass(frozen=True)
class _ItemIndex:
    """Index of one item block: ids, each item's distinct shingles (flattened) and partitions."""

    item_ids: pa.Array
    shingles: np.ndarray
    offsets: np.ndarray
    partitions: tuple[_IndexPartition, ...]


def _presence_slot(minhashes: np.ndarray) -> np.ndarray:
    """Map hashes to slots in the presence filter, which lets most windows skip binary search."""
    return minhashes.view(np.int64) & (1 << _PRESENCE_BITS) - 1


def _build_index_partition(
    shingle_words: int,
    items: np.ndarray,
    shingle_sets: list[np.ndarray],
    containment: ContainmentConfig,
) -> _IndexPartition:
    sizes = np.array([len(shingle_sets[item]) for item in items])
    window = int(sizes.max())
    # A shared shingle is the minimum of both the item and its window with probability at least
    # 1 / (their combined shingle count). With single-shingle windows, it is always the minimum.
    collision_prob = (containment.threshold * sizes / (sizes + window)).min()
    n_hashes = math.ceil(math.log(containment.miss_rate) / math.log1p(-collision_prob))
    multipliers = mix64(np.arange(n_hashes if window > 1 else 1, dtype=np.uint64)) | 1
    shingles = np.concatenate([shingle_sets[item] for item in items])
    starts = counts_to_offsets(sizes)[:-1]
    minhashes = np.concatenate(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
    )
    order = np.argsort(minhashes)
    presence = np.zeros(1 << _PRESENCE_BITS, bool)
    presence[_presence_slot(minhashes)] = True
    item_indices = np.tile(items, len(multipliers))[order]
    return _IndexPartition(
        shingle_words, window, multipliers, minhashes[order], item_indices, presence
    )


def _build_index(items: pa.Table, containment: ContainmentConfig) -> _ItemIndex:
    texts, shingle_sets, word_counts = items["text"].combine_chunks(), [], []
    for tokens in (
        hash_alphanumeric_tokens(texts[chunk_slice])
        for chunk_slice in iter_text_chunks(texts)
    ):
        lengths = tokens.counts.clip(1, containment.shingle_words)
        shingles_by_length = {
            n: _split_shingles_by_text(hash_shingles(tokens, n))
            for n in np.unique(lengths)
        }
        shingle_sets += [
            np.unique(shingles_by_length[length][item])
            for item, length in enumerate(lengths)
        ]
        word_counts += tokens.counts.tolist()
    items_by_partition = defaultdict(list)
    for item, (length, shingles) in enumerate(zip(word_counts, shingle_sets)):
        if length >= max(containment.min_words, 1):
            size_bucket = (len(shingles) - 1).bit_length()
            items_by_partition[
                min(length, containment.shingle_words), size_bucket
            ].append(item)
    partitions = tuple(
        _build_index_partition(length, np.array(indices), shingle_sets, containment)
        for (length, _), indices in items_by_partition.items()
    )
    shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    offsets = counts_to_offsets(np.array(list(map(len, shingle_sets)), np.int64))
    return _ItemIndex(items["item_id"].combine_chunks(), shingles, offsets, partitions)


def _split_shingles_by_text(shingles: TextHashes) -> list[np.ndarray]:
    return [
        shingles.values[start:stop]
        for start, stop in pairwise(counts_to_offsets(shingles.counts))
    ]


def _iter_candidates(
    partitions: Iterable[_IndexPartition], shingles: TextHashes
) -> _Candidates:
    """Yield deduplicated candidate items, one document at a time.

    Items that share a prompt template are all candidates for every document that quotes it, so
    materializing a whole chunk's candidates could take a thousand times the memory of the index.
    """
    candidates_by_doc = defaultdict(list)
    for partition in partitions:
        for doc_idx, items in partition.candidates(*shingles):
            candidates_by_doc[doc_idx].append(items)
    for doc_idx in sorted(candidates_by_doc):
        yield doc_idx, np.unique(np.concatenate(candidates_by_doc[doc_idx]))


def _compute_containment(
    index: _ItemIndex, items: np.ndarray, doc_shingles: np.ndarray
) -> np.ndarray:
    """Compute the exact containment of each given item in one document's shingles."""
    sorted_shingles = np.sort(doc_shingles)
    starts = index.offsets[items]
    sizes = index.offsets[items + 1] - starts
    item_shingles = index.shingles[
        np.repeat(starts, sizes) + ranks_within_groups(sizes)
    ]
    is_present = (
        sorted_shingles.take(
            np.searchsorted(sorted_shingles, item_shingles), mode="clip"
        )
        == item_shingles
    )
    return np.diff(counts_to_offsets(is_present)[counts_to_offsets(sizes)]) / sizes


def _search_chunk(
    texts: pa.Array, index: _ItemIndex, containment: ContainmentConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document indices, item indices and exact containment scores for a chunk's leaks."""
    tokens = hash_alphanumeric_tokens(texts)
    for length in {partition.shingle_words for partition in index.partitions}:
        partitions = (p for p in index.partitions if p.shingle_words == length)
        shingles = hash_shingles(tokens, length)
        shingles_by_doc = _split_shingles_by_text(shingles)
        for doc_idx, items in _iter_candidates(partitions, shingles):
            scores = _compute_containment(index, items, shingles_by_doc[doc_idx])
            if (is_leaked := scores >= containment.threshold).any():
                yield np.full(is_leaked.sum(), doc_idx), items[is_leaked], scores[
                    is_leaked
                ]


def _search_partition(
    batches: Iterator[pa.RecordBatch], index: _ItemIndex, containment: ContainmentConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_text_chunks(batch["text"])
    ):
        if leaks := list(_search_chunk(chunk["text"], index, containment)):
            doc_indices, items, scores = map(np.concatenate, zip(*leaks))
            yield (
                chunk.drop_columns("text")
                .take(doc_indices)
                .append_column("item_id", index.item_ids.take(items))
                .append_column("containment", pa.array(scores))
            )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    distinct_df = (
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    with staged(distinct_df) as items_df:
        index_bytes = F.sum(
            2 * octet_length("text").cast("bigint") + _INDEX_BYTES_PER_ITEM
        )
        n_blocks = (items_df.agg(index_bytes).first()[0] or 0) // block_bytes + 1
        block_id_expr = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        for block_id in range(n_blocks):
            yield items_df.filter(block_id_expr == block_id).toArrow()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and ``containment`` for each leaked item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Containment is the fraction of an
    item's distinct shingles that occur anywhere in the document. Text is tokenized with
    ``hash_alphanumeric_tokens``, so case, punctuation and surrounding markup do not prevent a
    match. The documents are not shuffled.

    Null texts, texts without words and empty tables on either side produce no matches. Benchmark
    items are deduplicated, while duplicate documents are each reported. Null ids are passed
    through, and other columns are ignored.
    """
    texts_df = select_id_and_text(docs, id_col, text_col).withColumns(
        {"text_hash": xxhash64("text"), "text": make_valid_utf8("text")}
    )
    schema = (
        texts_df.drop("text")
        .schema.add(benchmark.schema["item_id"])
        .add("containment", "double")
    )
    leak_dfs = []
    for items in _iter_item_blocks(benchmark, containment.block_bytes):
        index = _build_index(items, containment)
        search_fn = partial(_search_partition, index=index, containment=containment)
        leak_dfs.append(materialize(texts_df.mapInArrow(search_fn, schema), "leaks"))
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows of ``docs`` flagged by ``find_leaks``, matching on both id and text hash."""
    leaks_df = find_leaks(docs, benchmark, containment, id_col, text_col)
    join_condition = docs[id_col].eqNullSafe(leaks_df["doc_id"]) & (
        xxhash64(or_empty(docs[text_col])) == leaks_df["text_hash"]
    )
    return docs.join(with_join_hint(leaks_df), join_condition, "left_anti")
