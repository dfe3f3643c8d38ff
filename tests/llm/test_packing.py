"""Test packing plans and the lossless round trip from texts to packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cropledger.llm.pack_plan import non_negative_least_squares, plan_packs
from cropledger.llm.packing import assemble_sequences, place_pieces
from cropledger.llm.queries import packed_pieces, read_table
from cropledger.llm.tokenizing import TokenizerConfig, tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_sentence,
    collect_sorted,
    add_conflicting_columns,
)


def load_vocabulary(name: str = "word_bpe_49k.json") -> TokenizerConfig:
    return TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 1, name.startswith("word")
    )


def encode_documents(rows: list[tuple], path: str) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(path).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for _ in range(20):
        columns = rng.random((40, 15))
        target = rng.normal(1, 2, 15)
        solution = non_negative_least_squares(columns, target)
        gradient = columns @ (target - solution @ columns)
        assert (
            solution.min() >= 0
            and gradient.max() < 1e-7
            and abs(gradient @ solution) < 1e-7
        )


@settings(max_examples=60, deadline=None)
@given(st.data(), st.sampled_from([1, 7, 64, 301]))
def test_plan_packs_each_piece_once_without_exceeding_window(data, window):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11))
    )
    packed_counts = Counter()
    for pack in plan_packs(histogram, window):
        assert pack.repeats > 0 and 0 <= pack.free < window
        assert (
            pack.free + sum(length * copies for length, copies in pack.runs) == window
        )
        for length, copies in pack.runs:
            packed_counts[length] += copies * pack.repeats
    assert packed_counts == histogram


def test_plan_finds_perfect_fit_missed_by_greedy_packing():
    packs = plan_packs({51: 600, 27: 600, 22: 600, 40: 600, 30: 1200}, 100)
    assert sum(pack.repeats for pack in packs) == 1200


def brute_force_min_sequences(lengths: tuple[int, ...], window: int) -> int:
    """Return the minimum number of sequences needed to pack the pieces, by exhaustive search."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in states
            for i, load in enumerate([*loads, 0])
            if load + length <= window
        }
    return min(map(len, states))


def test_small_plans_are_within_one_sequence_of_optimal():
    cases = [
        c for n in range(1, 7) for c in combinations_with_replacement(range(1, 8), n)
    ]
    excess_counts = Counter(
        sum(pack.repeats for pack in plan_packs(Counter(case), 8))
        - brute_force_min_sequences(case, 8)
        for case in cases
    )
    assert excess_counts.keys() <= {0, 1} and excess_counts[0] >= 0.95 * len(cases)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    placed_df = spark.range(1, 9).selectExpr(
        "id AS sequence_id",
        "id doc_id",
        "id length",
        "0 offset",
        "binary(repeat('abcd', id)) ids",
    )
    sizes_df = assemble_sequences(placed_df, 8).selectExpr(
        "sequence_id", "length(ids) DIV 4"
    )
    assert [size for _, size in collect_sorted(sizes_df)] == [1, 2, 8, 4, 8, 8, 8, 8]


def test_packs_many_short_pieces_per_sequence():
    assert sum(pack.repeats for pack in plan_packs({1: 4096, 3: 10}, 2048)) == 3


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_sequences(spark, name):
    rng = Random(13)
    tokenizer_edge_cases = [
        "ΟΔΟΣ it's  e\u0301 \u0301x \u00a0 <|endoftext|>. \x1c\x85 中文 12",
        "word " * 63,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(generate_sentence(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    rows = list(enumerate([*texts, "the cat sat " * 100_000]))
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(make_documents_df(spark, rows)),
        load_vocabulary(name),
        64,
    )
    placed_df = place_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df, 64, 7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    recovered = defaultdict(list)
    for piece in placed_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(recovered[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        recovered[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert recovered == encode_documents(rows, load_vocabulary(name).path)
    padding = [
        np.frombuffer(row.ids, "<u4")[sum(row.lengths) :] for row in sequences.values()
    ]
    assert set(np.concatenate(padding)) <= {7} and sum(map(len, padding)) < 4 * 64


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    rng = Random(18)
    docs_df = make_documents_df(
        spark, [(n, generate_sentence(rng, 4)) for n in range(4000)]
    ).coalesce(1)
    expected = collect_sorted(
        tokenize_into_pieces(docs_df, replace(load_vocabulary(), by_word=False), 64)
    )
    for cache_limit in (0, 1 << 30):
        monkeypatch.setattr("cropledger.llm.tokenizing._KNOWN_WORD_BYTES", cache_limit)
        assert (
            collect_sorted(tokenize_into_pieces(docs_df, load_vocabulary(), 64))
            == expected
        )


def test_duplicate_row_placement_is_independent_of_partitioning(spark):
    rows = [(1, "same text")] * 9 + [(None, "same text"), (2, "same text"), (3, None)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), load_vocabulary(), 8
    )
    placed_df = place_pieces(pieces_df, 8)
    assert placed_df.select("sequence_id", "offset").distinct().count() == 12
    assert collect_sorted(placed_df) == collect_sorted(
        place_pieces(pieces_df.repartition(7), 8)
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = tokenize_into_pieces(make_documents_df(spark, []), load_vocabulary(), 8)
    assert assemble_sequences(place_pieces(pieces_df, 8), 8).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place_pieces(spark.range(1, 10).toDF("length"), 8)


def test_query_covers_all_tokens_with_high_packing_efficiency(spark, small_folder):
    rows = collect_sorted(
        read_table(spark, small_folder, "documents").select("doc_id", "text")
    )
    expected = encode_documents(rows, load_vocabulary().path)
    sequence_lengths = Counter()
    for piece in (
        packed_pieces(spark, small_folder).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = np.array(expected[piece.doc_id], "<u4")
        assert (
            zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            == piece.ids_crc32
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, expected.values()))
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)
