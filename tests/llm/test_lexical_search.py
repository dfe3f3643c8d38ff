"""Tests for BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sort_array

from cropledger.llm.lexical_search import BM25Config, group_identical_bags, search
from cropledger.llm.queries import benchmark_rankings
from cropledger.llm.query_blocks import iter_query_blocks
from cropledger.llm.statements import BENCHMARK_RANKINGS_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    get_physical_plan,
    generate_sentence,
    table,
    collect_sorted,
    add_conflicting_columns,
)

QUERIES_SCHEMA = "query_id string, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    docs: list[tuple], queries: list[tuple], ranking: BM25Config
) -> list[tuple]:
    bags = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    b = ranking.b_percent
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    terms_by_query = defaultdict(list)
    hits = []
    for query_id, text in set(queries):
        terms_by_query[query_id] += tokenize(text)

    def compute_bm25(query_terms: list[bytes], bag: Counter) -> int:
        length_norm = 100 - b + b * bag.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * bag[term]
                // (1000 * bag[term] + ranking.k1_tenths * length_norm)
            )
            for term in query_terms
            if term in bag
        )

    for query_id, query_terms in terms_by_query.items():
        scored_docs = [
            (doc_id, score)
            for doc_id, bag in bags
            if (score := compute_bm25(query_terms, bag))
        ]
        scored_docs.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(scored_docs[: ranking.top], 1)
        ]
    return sort_nulls_first(hits)


@pytest.mark.parametrize(
    "ranking", [BM25Config(), BM25Config(3, 9, 75, block_bytes=3000)]
)
def test_rankings_match_brute_force(spark, monkeypatch, ranking):
    monkeypatch.setattr("cropledger.llm.lexical_search._PRODUCTS_PER_STEP", 500)
    rng = Random(21)
    texts = [
        generate_sentence(rng, rng.randint(1, 90), rng.choice(["aa", "cc"]))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 300_000),
        "ÖL öl Öl, KALO_kalo",
    ] + [texts[0]] * 150
    texts += [f"kalo unasked{i}" for i in range(40)]
    docs = list(zip(rng.sample(range(-400, 400), len(texts)), texts))
    docs += [*docs[:5], (None, texts[1]), (None, texts[1])]
    query_texts = [*EDGE_CASE_TEXTS, texts[0], texts[1], "Kalo kalo ÖL", "unheard"]
    query_texts += [
        generate_sentence(rng, 12, language) for language in ("aa", "cc") * 5
    ]
    queries = [(f"q{i}", text) for i, text in enumerate(query_texts)]
    queries += [queries[7], ("q8", "one more"), (None, "one 2")]
    hits_df = search(
        make_documents_df(spark, docs), table(spark, queries, QUERIES_SCHEMA), ranking
    )
    assert collect_sorted(hits_df) == brute_force_search(docs, queries, ranking)


def test_score_ties_across_groups_break_by_doc_id(spark):
    docs = [(doc_id, ["a x", "b x", "a y", "z z"][doc_id % 4]) for doc_id in range(200)]
    queries_df = table(spark, [("q", "x y x y")], QUERIES_SCHEMA)
    hits_df = search(make_documents_df(spark, docs), queries_df, BM25Config(top=53))
    ranked_ids = [doc_id for _, _, doc_id, _ in collect_sorted(hits_df)]
    assert ranked_ids == [*range(2, 200, 4), 0, 1, 4]


def test_score_matches_hand_computed_value(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, "red red wine"), (2, "white"), (3, None)])
    )
    queries_df = table(
        spark, [(7, "Red!", "x")], "doc_id int, terms string, text string"
    )
    hits_df = search(docs_df, queries_df, query_id_col="doc_id", query_text_col="terms")
    # Two non-empty documents, four terms in total: IDF = 1000 * ln(2), length norm = 75 + 150 // 4.
    assert collect_sorted(hits_df) == [
        (7, 1, 1, 693 * (2 * 10**9 // (2000 + 12 * 112)))
    ]


def test_grouping_handles_hash_collisions_and_limits_skewed_groups_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: length(col("norm").cast("string")))
    bags_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "100 + int(id = 8) AS norm",
        "array(1) terms",
        "array(int(id = 9)) counts",
    )
    groups_df = group_identical_bags(bags_df, top=3).select(
        sort_array("members.doc_id")
    )
    assert collect_sorted(groups_df) == [([0, 1, 2],), ([8],), ([9],)]
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(groups_df)
    )


def test_query_blocks_respect_size_limit(spark):
    queries_df = spark.range(500).selectExpr("id % 2 AS size")
    blocks = list(iter_query_blocks(queries_df, lit(10), block_bytes=1500))
    assert sum(map(len, blocks)) == 500 and max(map(len, blocks)) <= 150


def test_empty_tables(spark):
    docs, queries = [(1, "one two")], [("q", "two")]
    for doc_rows, query_rows in (
        ([], queries),
        (docs, []),
        ([(1, None), (2, "?")], queries),
    ):
        hits_df = search(
            make_documents_df(spark, doc_rows), table(spark, query_rows, QUERIES_SCHEMA)
        )
        assert (
            hits_df.columns == ["query_id", "rank", "doc_id", "score"]
            and hits_df.isEmpty()
        )


def test_query_matches_reference_sql(spark, small_folder):
    hits_df = benchmark_rankings(spark, small_folder)
    assert assert_matches_sql(hits_df, BENCHMARK_RANKINGS_SQL, small_folder) > 0
