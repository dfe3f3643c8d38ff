"""MinHash signatures and exact similarity for texts modeled as bags (multisets) of word shingles.

Signatures use Ertl's BagMinHash. A shingle that occurs ``w`` times covers weight levels 1 to ``w``.
Each level has its own Poisson process, seeded by shingle and level. Its points are assigned to
random signature components, and each component keeps its minimum point. The probability that two
bags agree on a component then equals their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cropledger.llm.batches import CHUNK_ROWS, counts_to_offsets, ranks_within_groups
from cropledger.llm.shingles import (
    GOLDEN_GAMMA,
    mix64,
    hash_shingles,
    hash_whitespace_tokens,
)

# Pack the bag's index in its chunk and the shingle hash into one integer, so one sort groups both.
_BAG_INDEX_BITS = (CHUNK_ROWS - 1).bit_length()
_HASH_BITS = 64 - _BAG_INDEX_BITS

_MAX_WEIGHT = 1 << 31
_BITMAP_BITS_PER_SHINGLE = 4


def _pack_bag_hashes(bag_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bag_indices.astype(np.uint64) << _HASH_BITS | hashes >> _BAG_INDEX_BITS


def _unpack_bag_index(packed: np.ndarray) -> np.ndarray:
    return (packed >> _HASH_BITS).astype(np.int64)


@dataclass(frozen=True)
class Bags:
    """Shingle multisets for one chunk of texts.

    ``sizes`` holds each bag's total shingle count. ``owners`` (bag index), ``shingles`` (hash) and
    ``weights`` (count) have one entry per distinct shingle in a bag, ordered by bag.
    """

    sizes: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Bags:
        """Build one bag per text by counting its shingles."""
        if len(texts) > CHUNK_ROWS:
            raise ValueError(f"a chunk holds at most {CHUNK_ROWS} texts")
        hashes, sizes = hash_shingles(hash_whitespace_tokens(texts), shingle_words)
        packed = _pack_bag_hashes(np.repeat(np.arange(len(sizes)), sizes), hashes)
        packed, weights = np.unique(packed, return_counts=True)
        return cls(sizes, _unpack_bag_index(packed), packed << _BAG_INDEX_BITS, weights)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags to sets: return a bag index and distinct hash per shingle occurrence."""
        ordinals = ranks_within_groups(self.weights).astype(np.uint64)
        hashes = mix64(np.repeat(self.shingles, self.weights) + ordinals * GOLDEN_GAMMA)
        return np.repeat(self.owners, self.weights), hashes


def _to_uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40


def _to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(_to_uniform(bits))


def _to_component_index(bits: np.ndarray, num_components: int) -> np.ndarray:
    return (bits & 0xFFFFFF).view(np.int64) * num_components >> 24


def _iter_level_processes(
    bags: Bags, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag index, seed and first point of covered levels with a point within the cutoff.

    Each shingle starts with a single process spanning all levels. When a level range is split, one
    subrange inherits the first point and the other draws a later one. Subranges above the shingle's
    weight or past the cutoff are pruned, so the cost does not grow with the weight.
    """
    shingle_idx = np.flatnonzero(cutoffs[bags.owners] > 0)
    low, high = np.zeros_like(shingle_idx), np.full_like(shingle_idx, _MAX_WEIGHT)
    seed = mix64(bags.shingles[shingle_idx])
    point = _to_exponential(seed) / _MAX_WEIGHT
    while len(shingle_idx):
        # Nearly all weights are small, so skew the split to keep low levels near the tree's root.
        split = np.minimum(2 * low + 1, (low + high) // 2)
        in_lower = _to_uniform(mix64(seed + 1)) * (high - low) < split - low
        delay = _to_exponential(mix64(seed + 2))
        cutoff = cutoffs[bags.owners[shingle_idx]]
        weight = bags.weights[shingle_idx]
        subranges = ((3, low, split, in_lower), (4, split, high, ~in_lower))
        children = []
        for salt, start, stop, inherits_point in subranges:
            first_point = np.where(
                inherits_point, point, point + delay / (stop - start)
            )
            active = np.flatnonzero((first_point <= cutoff) & (start < weight))
            children.append(
                (
                    shingle_idx[active],
                    start[active],
                    stop[active],
                    mix64(seed[active] + salt),
                    first_point[active],
                )
            )
        shingle_idx, low, high, seed, point = map(np.concatenate, zip(*children))
        is_leaf = high - low == 1
        yield bags.owners[shingle_idx[is_leaf]], seed[is_leaf], point[is_leaf]
        shingle_idx, low, high, seed, point = (
            arr[~is_leaf] for arr in (shingle_idx, low, high, seed, point)
        )


def _update_minima(minima: np.ndarray, bags: Bags, cutoffs: np.ndarray) -> None:
    """Update ``minima`` in place with all points up to each bag's cutoff."""
    num_components = minima.shape[1]
    flat_minima = minima.reshape(-1)
    bag_idx, seed, point = map(
        np.concatenate, zip(*_iter_level_processes(bags, cutoffs))
    )
    np.minimum.at(
        flat_minima,
        bag_idx * num_components + _to_component_index(seed, num_components),
        point,
    )
    num_drawn = 1
    while len(bag_idx):
        bits = mix64(
            np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            + seed
        )
        points = point + np.cumsum(_to_exponential(bits), axis=0)
        np.minimum.at(
            flat_minima,
            (
                bag_idx * num_components + _to_component_index(bits, num_components)
            ).ravel(),
            points.ravel(),
        )
        active = points[-1] <= cutoffs[bag_idx]
        bag_idx = bag_idx[active]
        seed = seed[active]
        point = points[-1][active]
        num_drawn = 2 * num_drawn


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return a signature of ``num_components`` unsigned integers per bag.

    The processes stop at a cutoff by which 95% of bags have filled every component. The rest are
    retried with a doubled cutoff, so early stopping never changes a signature. All empty bags have
    the same signature.
    """
    minima = np.full((len(bags.sizes), num_components), np.inf)
    cutoffs = (
        (bags.sizes > 0)
        * num_components
        * (math.log(num_components) + 3)
        / np.maximum(bags.sizes, 1)
    )
    while cutoffs.any():
        _update_minima(minima, bags, cutoffs)
        cutoffs = np.where(minima.max(axis=1) > cutoffs, 2 * cutoffs, 0)
    # Casting to float32 masks last-digit differences in log() results across CPUs.
    return minima.astype(np.float32).view(np.uint32)


def compute_band_keys(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return a 64-bit LSH key per bag and band. Keys match when all the band's components do."""
    positions = np.arange(num_bands * rows_per_band, dtype=np.uint64) << 32
    components = mix64(compute_signatures(bags, num_bands * rows_per_band) + positions)
    return components.reshape(-1, num_bands, rows_per_band).sum(axis=2).view(np.int64)


def compute_fingerprints(bags: Bags) -> list[bytes]:
    """Return a 128-bit digest of each bag's full contents."""
    _, hashes = bags.occurrences()
    return [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(counts_to_offsets(bags.sizes))
    ]


def compute_parity_bitmaps(bags: Bags) -> list[bytes]:
    """Return a bitmap per bag in which each occurrence flips one bit. Widths are powers of two.

    The Hamming distance between two bitmaps is a lower bound on the symmetric difference of their
    bags, so it prunes most dissimilar pairs with no false negatives (Sandes, Teodoro and Melo,
    "Bitmap Filter").
    """
    min_widths = np.maximum(bags.sizes * _BITMAP_BITS_PER_SHINGLE, 64)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets, (bag_indices, hashes) = counts_to_offsets(widths), bags.occurrences()
    bits = np.zeros(offsets[-1], np.uint8)
    np.bitwise_xor.at(
        bits,
        offsets[bag_indices] + (hashes.view(np.int64) & widths[bag_indices] - 1),
        1,
    )
    packed = np.packbits(bits, bitorder="little").tobytes()
    return [packed[start:stop] for start, stop in pairwise(offsets // 8)]


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Return the exact element-wise weighted Jaccard similarity. Two empty bags score 1."""
    merged = np.sort(
        np.concatenate(
            [
                _pack_bag_hashes(*left.occurrences()),
                _pack_bag_hashes(*right.occurrences()),
            ]
        )
    )
    intersection = np.bincount(
        _unpack_bag_index(merged[1:][merged[1:] == merged[:-1]]),
        minlength=len(left.sizes),
    )
    union = left.sizes + right.sizes - intersection
    return np.where(union > 0, intersection / np.maximum(union, 1), 1.0)
