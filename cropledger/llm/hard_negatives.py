"""Mine hard negatives for contrastive training using a secondary sort.

Each scored pair is packed into a composite key of anchor, descending score and id. Keys are
partitioned by anchor and sorted, so each anchor's pairs are streamed in descending score order.
Each positive defines a score window below its own score, and negatives that fall inside it are
emitted immediately. The open windows are the only state kept per anchor.

Shuffling all pairs would produce (anchors x rows) keys. Instead, a first scan finds the scores of
each anchor's positives, and in a second scan each task emits only its local top-k pairs per window.
No other pair could be selected, and the vectors themselves are never shuffled.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, row_number, size

from cropledger.llm.batches import top_k_per_group, ranks_within_groups, slice_by_size
from cropledger.llm.frames import (
    create_literal_table,
    get_shuffle_partitions,
    materialize,
)
from cropledger.llm.query_blocks import iter_query_blocks

TRIPLET_COLUMNS = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

# Key layout: anchor index within its block, anchor id, inverted score, is_negative flag, row id.
# All fields are unsigned and big-endian, so sorting the bytes sorts the pairs.
# Positives sort first on tied scores, since a window may start at its positive's own score.
_SORT_KEY_FORMAT = ">IQQ?Q"
_INT64_BIAS = 1 << 63
_INT64_MAX = _INT64_BIAS - 1

_TILE_SIDE = 1 << 10
_TILE_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting (anchor, positive, negative) triplets.

    Attributes:
        positives: Number of top-scoring rows with the anchor's label to use as positives.
        negatives: Number of rows with a different label to select per positive.
        least_percent: Minimum negative score, as a percentage of the positive's score.
        most_percent: Maximum negative score, on the same scale. Below 100 avoids false negatives.
        scale: Quantization factor. ``x`` becomes ``floor(scale * x)`` for exact integer scores.
        block_bytes: Size of each block of anchors. Each block requires two scans of the rows.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.least_percent < self.most_percent <= 100:
            raise ValueError("the percentages must rise, within 0 to 100")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return inclusive score bounds for negatives. No score fits if ``positive_score`` < 0."""
        scaled_min = self.least_percent * positive_score
        scaled_max = self.most_percent * positive_score
        return -(-scaled_min // 100), scaled_max // 100


@dataclass(frozen=True)
class _AnchorBlock:
    """A block of anchors sorted by label, with labels encoded as indices into ``label_names``.

    ``lows`` and ``highs`` bound the candidate scores. The first column applies to rows with the
    anchor's label; the remaining columns, one per positive, apply to rows with a different label.
    """

    ids: np.ndarray
    labels: np.ndarray
    label_names: pa.Array
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def _to_quantised_matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Quantize vectors into rows of integer-valued floats, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = ranks_within_groups(lengths)
    components = np.floor(vectors.flatten().to_numpy() * scale)
    matrix = np.zeros((len(lengths), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = components[in_bounds]
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Floats are much faster and are exact below 2**53."""
    upper_bound = np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
    if upper_bound < 2.0**53:
        return (left @ right.T).astype(np.int64)
    if upper_bound < 2.0**62:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError(
        "scores may not fit 64 bits; normalise the vectors or lower the scale"
    )


class _TopKBuffer:
    """A task's top-k pairs per anchor and score range. Rows must arrive in ascending id order."""

    def __init__(self, anchors: _AnchorBlock, mining: MiningConfig) -> None:
        self._anchors = anchors
        self._lows = anchors.lows.copy()
        self._room = np.array(
            [mining.positives, *[mining.negatives] * mining.positives]
        )
        # Per anchor tile: each pair's range id, score, row position in the partition and row id.
        self._held: dict[int, np.ndarray] = {}

    def offer(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, row_offset: int
    ) -> None:
        """Score rows against all anchors. ``row_offset`` is their offset within the partition."""
        anchors = self._anchors
        n_ranges = self._lows.shape[1]
        for start in range(0, len(anchors.ids), _TILE_SIDE):
            tile = slice(start, start + _TILE_SIDE)
            # Until the windows are known, only rows that share an anchor's label need scoring.
            candidate_rows = np.flatnonzero(
                np.isin(labels, anchors.labels[tile]) | (n_ranges > 1)
            )
            scores = _inner_products(anchors.vectors[tile], vectors[candidate_rows])
            anchor_idx, row_idx = np.nonzero(
                scores >= self._lows[tile].min(axis=1, keepdims=True)
            )
            score = scores[anchor_idx, row_idx]
            anchor_idx = anchor_idx + start
            row_idx = candidate_rows[row_idx]
            is_eligible = score[:, None] >= self._lows[anchor_idx]
            is_eligible &= score[:, None] <= anchors.highs[anchor_idx]
            is_eligible &= (labels[row_idx] != anchors.labels[anchor_idx])[:, None] == (
                np.arange(n_ranges) > 0
            )
            pair_idx, range_idx = np.nonzero(
                is_eligible & (ids[row_idx] != anchors.ids[anchor_idx])[:, None]
            )
            if len(pair_idx):
                range_ids = anchor_idx[pair_idx] * n_ranges + range_idx
                row_idx = row_idx[pair_idx]
                self._admit(
                    start,
                    np.stack(
                        [range_ids, score[pair_idx], row_offset + row_idx, ids[row_idx]]
                    ),
                )

    def _admit(self, start: int, pairs: np.ndarray) -> None:
        pairs = np.concatenate([self._held.get(start, pairs[:, :0]), pairs], axis=1)
        range_ids, scores, positions, _ = pairs
        capacity = self._room[range_ids % self._lows.shape[1]]
        top_k_idx, ranks = top_k_per_group(range_ids, (-scores, positions), capacity)
        # Later rows never have a smaller id, so they need a higher score to enter a full range.
        cutoff_idx = top_k_idx[ranks == capacity[top_k_idx] - 1]
        self._lows.reshape(-1)[range_ids[cutoff_idx]] = scores[cutoff_idx] + 1
        self._held[start] = pairs[:, top_k_idx]

    def pairs(self) -> Iterator[np.ndarray]:
        """Yield (anchor index, score, is_negative, row id) arrays, deduplicated across ranges."""
        for range_ids, scores, positions, ids in self._held.values():
            anchor_idx, range_idx = np.divmod(range_ids, self._lows.shape[1])
            yield np.unique(
                np.stack([anchor_idx, scores, range_idx > 0, ids, positions]), axis=1
            )[:-1]


def _collect_top_k(
    batches: Iterator[pa.RecordBatch], anchors: _AnchorBlock, mining: MiningConfig
) -> _TopKBuffer:
    top_k = _TopKBuffer(anchors, mining)
    row_offset = 0
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for rows in (
            batch[tile] for tile in slice_by_size(lengths, _TILE_COMPONENTS, _TILE_SIDE)
        ):
            labels = (
                pc.index_in(rows["label"], anchors.label_names).fill_null(-1).to_numpy()
            )
            vectors = _to_quantised_matrix(
                rows["vector"], anchors.vectors.shape[1], mining.scale
            )
            top_k.offer(rows["id"].to_numpy(), labels, vectors, row_offset)
            row_offset += len(rows)
    return top_k


def _emit_positive_scores(
    batches: Iterator[pa.RecordBatch], anchors: _AnchorBlock, mining: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for anchor_idx, score, _, _ in _collect_top_k(batches, anchors, mining).pairs():
        yield pa.record_batch({"anchor": anchor_idx, "score": score})


def _emit_sort_keys(
    batches: Iterator[pa.RecordBatch], anchors: _AnchorBlock, mining: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for anchor_idx, *pair_columns in _collect_top_k(batches, anchors, mining).pairs():
        fields = (
            column.tolist()
            for column in (anchor_idx, anchors.ids[anchor_idx], *pair_columns)
        )
        yield pa.record_batch({"key": pa.array(map(pack_key, *fields), pa.binary())})


def pack_key(
    anchor: int, anchor_id: int, score: int, is_negative: bool, row_id: int
) -> bytes:
    """Pack a scored pair into a sort key. The ``anchor`` index disambiguates duplicate ids."""
    fields = (
        anchor,
        anchor_id + _INT64_BIAS,
        _INT64_MAX - score,
        is_negative,
        row_id + _INT64_BIAS,
    )
    return struct.pack(_SORT_KEY_FORMAT, *fields)


def _unpack_anchor_index(key: bytes) -> int:
    return struct.unpack(_SORT_KEY_FORMAT, key)[0]


@dataclass
class _WindowState:
    positive_id: int
    positive_score: int
    low: int
    high: int
    taken: int = 0


def stream_triplets(
    sorted_keys: Iterable[bytes], mining: MiningConfig
) -> Iterator[tuple]:
    """Yield rows matching ``TRIPLET_COLUMNS`` from sorted keys, using constant memory."""
    unpacked = (struct.unpack(_SORT_KEY_FORMAT, key) for key in sorted_keys)
    for (_, anchor_id), pairs in groupby(unpacked, itemgetter(0, 1)):
        windows: list[_WindowState] = []
        for _, _, inverted_score, is_negative, biased_id in pairs:
            score = _INT64_MAX - inverted_score
            row_id = biased_id - _INT64_BIAS
            if not is_negative:
                if len(windows) < mining.positives:
                    windows.append(_WindowState(row_id, score, *mining.window(score)))
                continue
            for window in windows:
                if (
                    window.taken < mining.negatives
                    and window.low <= score <= window.high
                ):
                    window.taken += 1
                    ids = (
                        anchor_id - _INT64_BIAS,
                        window.positive_id,
                        window.taken,
                        row_id,
                    )
                    yield *ids, window.positive_score, score


def _init_positive_search(block: pa.RecordBatch, mining: MiningConfig) -> _AnchorBlock:
    """Build an anchor block with one unbounded score range per anchor, for same-label rows."""
    block = block.sort_by("label")
    labels = block["label"].dictionary_encode()
    width = pc.max(block["vector"].value_lengths())
    highs = np.full((len(block), 1), _INT64_MAX)
    vectors = _to_quantised_matrix(block["vector"], width.as_py(), mining.scale)
    ids_and_labels = block["id"].to_numpy(), labels.indices.to_numpy()
    return _AnchorBlock(*ids_and_labels, labels.dictionary, vectors, -highs, highs)


def _narrow_score_windows(
    rows: DataFrame, anchors: _AnchorBlock, mining: MiningConfig
) -> _AnchorBlock:
    """Scan for each anchor's top positive scores and narrow its score ranges accordingly."""
    scan_fn = partial(_emit_positive_scores, anchors=anchors, mining=mining)
    rank_expr = row_number().over(Window.partitionBy("anchor").orderBy(desc("score")))
    ranked_df = rows.mapInArrow(scan_fn, "anchor bigint, score bigint").withColumn(
        "place", rank_expr
    )
    top_positives = ranked_df.filter(col("place") <= mining.positives).toArrow()
    lows = np.full((len(anchors.ids), 1 + mining.positives), _INT64_MAX)
    highs = np.full_like(lows, _INT64_MAX)
    for anchor_idx, score, rank in zip(*top_positives.to_pydict().values()):
        lows[anchor_idx, 0] = min(lows[anchor_idx, 0], score)
        lows[anchor_idx, rank], highs[anchor_idx, rank] = mining.window(score)
    return replace(anchors, lows=lows, highs=highs)


def _mine_block(
    rows: DataFrame, block: pa.RecordBatch, mining: MiningConfig
) -> DataFrame:
    anchors = _narrow_score_windows(rows, _init_positive_search(block, mining), mining)
    keys_df = rows.mapInArrow(
        partial(_emit_sort_keys, anchors=anchors, mining=mining), "key binary"
    )
    triplets_rdd = (
        keys_df.rdd.map(lambda row: (bytes(row.key), None))
        .repartitionAndSortWithinPartitions(
            get_shuffle_partitions(rows.sparkSession), _unpack_anchor_index
        )
        .keys()
        .mapPartitions(partial(stream_triplets, mining=mining))
    )
    return materialize(
        rows.sparkSession.createDataFrame(triplets_rdd, TRIPLET_COLUMNS),
        "hard-negatives",
    )


def _filter_valid_rows(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    projected_df = rows.select(
        rows[id_col].cast("bigint").alias("id"),
        rows[label_col].alias("label"),
        rows[vector_col].cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return projected_df.filter(isnotnull("id") & isnotnull("label") & is_finite)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    mining: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return the hardest negatives for each (anchor, positive) pair, as ``TRIPLET_COLUMNS``.

    Both inputs need an integer id, a vector and a label. Rows are ranked by inner product with the
    anchor, with ties broken by ascending id. ``rank`` is the negative's 1-based rank for its
    positive. Rows with the same id as the anchor are skipped.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Shorter
    vectors are zero-padded. Neither rows nor anchors are deduplicated. Other columns are ignored,
    and the result is empty if either input is empty. Raises an error if scores could overflow
    64 bits.
    """
    input_cols = id_col, vector_col, label_col
    rows = _filter_valid_rows(rows, *input_cols).sortWithinPartitions("id")
    anchor_bytes = 8 * (size("vector") + 2 * mining.positives + 4)
    blocks = iter_query_blocks(
        _filter_valid_rows(anchors, *input_cols), anchor_bytes, mining.block_bytes
    )
    triplet_dfs = [_mine_block(rows, block, mining) for block in blocks]
    return reduce(
        DataFrame.union,
        triplet_dfs or [create_literal_table(rows.sparkSession, [], TRIPLET_COLUMNS)],
    )
