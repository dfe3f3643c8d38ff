"""Tests for hard-negative mining against a brute-force ranking of all candidates per anchor."""

from __future__ import annotations

import math
from itertools import chain, count, islice
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from cropledger.llm import hard_negatives
from cropledger.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_key,
    stream_triplets,
)
from cropledger.llm.queries import read_table
from tests.llm.corpora import collect_sorted, add_conflicting_columns

EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, [0.5, None, 0.5], "a"),
    (902, [math.nan, 0.5, 0.5], "b"),
    (903, [-math.inf, 0.5, 0.5], "b"),
    (904, [0.5, 0.5, 0.5], None),
    (None, [0.5, 0.5, 0.5], "a"),
    (905, [], "a"),
    (906, [0.0, 0.0, 0.0], "b"),
    (907, [0.75], "c"),
    (908, [0.5, 0.5, 0.5, 9.0], "c"),
    (909, [0.5, 0.5, 0.5], "alone"),
    (-(2**63), [0.25, 0.5, 0.25], "a"),
    (2**63 - 1, [0.25, 0.5, 0.25], "b"),
]


def vectors(spark, rows: list[tuple]):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.string(),
    }
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def brute_force_triplets(
    anchors: list[tuple], rows: list[tuple], mining: MiningConfig
) -> list[tuple]:
    def quantize_valid_rows(records: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(mining.scale * x) for x in vector], label)
            for vec_id, vector, label in records
            if None not in (vec_id, vector, label)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    triplets, rows = [], quantize_valid_rows(rows)
    for anchor_id, anchor, anchor_label in quantize_valid_rows(anchors):
        ranked = sorted(
            (-sum(a * x for a, x in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        )
        for positive_id, positive_score in [
            (k, -s) for s, k, same_label in ranked if same_label
        ][: mining.positives]:
            lower, upper = (
                mining.least_percent * positive_score,
                mining.most_percent * positive_score,
            )
            candidates = [
                (k, -s)
                for s, k, same_label in ranked
                if not same_label and lower <= -100 * s <= upper
            ]
            for rank, (negative_id, negative_score) in enumerate(
                candidates[: mining.negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)


def generate_rows(rng: Random, n_rows: int) -> list[tuple]:
    return [
        (vec_id, [rng.uniform(-1, 1) for _ in range(3)], rng.choice("abc"))
        for vec_id in rng.sample(range(-400, 400), n_rows)
    ]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 7, 0, 100, scale=3, block_bytes=2000)]
)
def test_triplets_match_brute_force(spark, monkeypatch, mining):
    monkeypatch.setattr(hard_negatives, "_TILE_SIDE", 16)
    rows = generate_rows(Random(31), 300)
    rows += [
        (vec_id, [0.5, 0.25, -0.125], "abc"[vec_id % 3]) for vec_id in range(400, 550)
    ]
    rows += rows[:20] + EDGE_CASE_ROWS
    anchors = (
        rows[: -len(EDGE_CASE_ROWS) : 15]
        + EDGE_CASE_ROWS
        + [(1000, [0.5, 0.5, 0.5], "unseen")]
    )
    triplets_df = mine_hard_negatives(
        *(add_conflicting_columns(vectors(spark, r)) for r in (anchors, rows)), mining
    )
    expected = brute_force_triplets(anchors, rows, mining)
    assert collect_sorted(triplets_df) == expected and len(expected) > 300


def test_selects_negatives_within_score_range(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 95, 5: 60, 6: 50, 7: 49, 8: 29, 9: -10, 10: -8}
    rows = [
        (vec_id, [score], "a" if vec_id in (1, 5, 9) else "b")
        for vec_id, score in scores.items()
    ]
    anchors = vectors(spark, [(0, [1], "a")])
    triplets_df = mine_hard_negatives(
        anchors, vectors(spark, rows), MiningConfig(scale=1)
    )
    assert collect_sorted(triplets_df) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 95),
        (0, 1, 3, 6, 100, 50),
        (0, 5, 1, 6, 60, 50),
        (0, 5, 2, 7, 60, 49),
    ]


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [
        (vec_id, [2**29 + 1 - vec_id * 2**25, 1], "ab"[vec_id > 1])
        for vec_id in range(6)
    ]
    input_dfs = (vectors(spark, rows[:1]), vectors(spark, rows))
    mining = MiningConfig(scale=1)
    assert (
        collect_sorted(mine_hard_negatives(*input_dfs, mining))
        == brute_force_triplets(rows[:1], rows, mining)
        != []
    )
    with pytest.raises(Exception, match="scores may not fit 64 bits"):
        mine_hard_negatives(*input_dfs, MiningConfig(scale=256))


def test_packed_keys_preserve_sort_order():
    rng = Random(32)
    boundary_values = [-(2**62), -256, -1, 0, 1, 255, 2**62]
    pairs = [
        (
            rng.choice([0, 1, 256]),
            5,
            rng.choice(boundary_values),
            rng.random() < 0.5,
            vec_id,
        )
        for vec_id in boundary_values * 30
    ]
    sorted_by_key = sorted(pairs, key=lambda pair: pack_key(*pair))
    assert sorted_by_key == sorted(
        pairs, key=lambda pair: (pair[0], -pair[2], *pair[3:])
    )


def test_stream_triplets_emits_negatives_lazily():
    infinite_keys = (pack_key(0, 1, 900, True, vec_id) for vec_id in count(3))
    triplets = stream_triplets(
        chain([pack_key(0, 1, 1000, False, 2)], infinite_keys), MiningConfig()
    )
    assert [negative_id for _, _, _, negative_id, _, _ in islice(triplets, 3)] == [
        3,
        4,
        5,
    ]


def test_task_emits_bounded_keys_per_anchor_when_scores_tie():
    mining = MiningConfig()
    anchor_batch = pa.record_batch({"id": [0], "label": ["a"], "vector": [[1.0]]})
    anchors = hard_negatives._init_positive_search(anchor_batch, mining)
    candidate_batch = pa.record_batch(
        {"id": range(9000), "label": ["a"] * 9000, "vector": [[1.0]] * 9000}
    )
    assert (
        sum(
            map(len, hard_negatives._emit_sort_keys([candidate_batch], anchors, mining))
        )
        == mining.positives
    )


def test_task_retries_do_not_change_results(spark, monkeypatch):
    def fail_on_first_attempt(keys, mining):
        for triplet in stream_triplets(keys, mining):
            yield triplet
            if TaskContext.get().attemptNumber() == 0:
                raise MemoryError("the executor is lost")

    monkeypatch.setattr(hard_negatives, "stream_triplets", fail_on_first_attempt)
    rows = generate_rows(Random(33), 60)
    triplets_df = mine_hard_negatives(vectors(spark, rows[:9]), vectors(spark, rows))
    assert collect_sorted(triplets_df) == brute_force_triplets(
        rows[:9], rows, MiningConfig()
    )


def test_empty_tables(spark):
    single_row_df = vectors(spark, [(1, [0.5], "a")])
    empty_df = vectors(spark, [])
    for anchors, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        triplets_df = mine_hard_negatives(anchors, candidates)
        assert (
            triplets_df.columns[:3] == ["anchor_id", "positive_id", "rank"]
            and triplets_df.isEmpty()
        )


def test_triplets_from_stored_embeddings_match_brute_force(spark, small_folder):
    embeddings_df = read_table(spark, small_folder, "embeddings")
    rows = list(map(tuple, embeddings_df.collect()))
    anchors = [row for row in rows if row[0] % 50 == 0]
    triplets_df = mine_hard_negatives(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df
    )
    assert (
        collect_sorted(triplets_df)
        == brute_force_triplets(anchors, rows, MiningConfig())
        != []
    )
