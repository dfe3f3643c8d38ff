"""Compute a sequence packing plan from a histogram of piece lengths.

Implements non-negative least-squares (NNLS) histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination"). Runtime and plan size depend only on the context window, not
on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Bin lengths into at most this many classes to keep three-piece combinations below 6,000.
_LENGTH_CLASSES = 256
_MAX_COMBINATION_DEPTH = 3


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences: (length, copies) runs and the free capacity."""

    repeats: int
    runs: tuple[tuple[int, int], ...]
    free: int


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the descending integer partitions of ``total`` with at most ``max_parts`` parts."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes the squared error of ``x @ columns`` against ``target``.

    Uses the Lawson-Hanson active-set method, whose sparse solution is robust to rounding.
    """
    solution = np.zeros(len(columns))
    support = np.empty(0, np.int64)
    residual, error = target, np.inf
    tolerance = 1e-10 * max(np.abs(target).max(), 1)
    while residual @ residual < error:
        error = residual @ residual
        gradient = columns @ residual
        gradient[support] = 0
        if gradient.max() <= tolerance:
            break
        support = np.append(support, gradient.argmax())
        while True:
            submatrix = columns[support]
            current = solution[support]
            optimum = np.linalg.solve(submatrix @ submatrix.T, submatrix @ target)
            infeasible = np.flatnonzero(optimum < 0)
            if not len(infeasible):
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - optimum[infeasible]
            )
            solution[support] = np.maximum(
                current + step_sizes.min() * (optimum - current), 0
            )
            solution[support[infeasible[step_sizes.argmin()]]] = 0
            support = np.delete(support, infeasible[step_sizes.argmin()])
        solution[support], residual = optimum, target - optimum @ submatrix
    return solution


def _solve_combination_counts(
    length_counts: Counter, class_width: int, n_classes: int
) -> list[tuple[int, tuple]]:
    """Return the rounded repeat count of each selected class combination, in descending order."""
    combinations = list(
        _integer_partitions(n_classes, _MAX_COMBINATION_DEPTH, n_classes)
    )
    packing_matrix = np.array(
        [np.bincount(parts, minlength=n_classes + 1)[1:] for parts in combinations]
    )
    per_length = np.array(
        [length_counts[length] for length in range(1, n_classes * class_width + 1)]
    )
    histogram = per_length.reshape(n_classes, class_width).sum(axis=1)
    # Down-weight the residuals of short pieces, which are the easiest to pack afterwards.
    weights = np.sqrt(np.arange(1, n_classes + 1) / n_classes)
    repeats = np.rint(
        non_negative_least_squares(packing_matrix * weights, histogram * weights)
    )
    return sorted(
        ((int(n), parts) for n, parts in zip(repeats, combinations) if n), reverse=True
    )


def _fill_combination(
    remaining: Counter, parts: tuple, repeats: int, class_width: int, window: int
) -> Iterator[Pack]:
    """Yield packs for a class combination, consuming lengths from ``remaining`` while available."""
    while repeats:
        selected = Counter()
        for part in parts:
            class_lengths = range(part * class_width, (part - 1) * class_width, -1)
            length = next(
                (n for n in class_lengths if remaining[n] > selected[n]), None
            )
            if length is None:
                return
            selected[length] += 1
        n_filled = min(
            repeats,
            *(remaining[length] // copies for length, copies in selected.items()),
        )
        remaining.subtract(
            {length: copies * n_filled for length, copies in selected.items()}
        )
        repeats -= n_filled
        yield Pack(n_filled, tuple(selected.items()), window - sum(selected.elements()))


def _pack_best_fit_decreasing(
    packs: list[Pack], remaining: Counter, window: int
) -> list[Pack]:
    """Assign the remaining pieces, longest first, to the packs with the tightest fit."""
    by_free_capacity = attrgetter("free")
    packs = sorted(packs, key=by_free_capacity)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(packs, length, key=by_free_capacity)
            best_fit = (
                packs.pop(index) if index < len(packs) else Pack(count, (), window)
            )
            copies = min(best_fit.free // length, count)
            n_filled = min(best_fit.repeats, count // copies)
            extended = Pack(
                n_filled,
                (*best_fit.runs, (length, copies)),
                best_fit.free - copies * length,
            )
            insort(packs, extended, key=by_free_capacity)
            if best_fit.runs and best_fit.repeats > n_filled:
                insort(
                    packs,
                    best_fit._replace(repeats=best_fit.repeats - n_filled),
                    key=by_free_capacity,
                )
            count -= n_filled * copies
    return packs


def plan_packs(histogram: Mapping[int, int], window: int) -> list[Pack]:
    """Return packs of at most ``window`` tokens that cover exactly the pieces in ``histogram``."""
    if any(length is None or not 0 < length <= window for length in histogram):
        raise ValueError(f"pieces must be 1 to {window} tokens long")
    remaining = Counter(histogram)
    class_width = -(-window // _LENGTH_CLASSES)
    packs = [
        pack
        for repeats, parts in _solve_combination_counts(
            remaining, class_width, window // class_width
        )
        for pack in _fill_combination(remaining, parts, repeats, class_width, window)
    ]
    return _pack_best_fit_decreasing(packs, remaining, window)
