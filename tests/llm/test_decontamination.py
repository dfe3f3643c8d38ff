"""Tests for benchmark containment search against a brute-force all-pairs reference."""

from __future__ import annotations

import json
import re
import tracemalloc
from random import Random

import pyarrow as pa
import pytest

from cropledger.llm.decontamination import (
    ContainmentConfig,
    _build_index,
    _search_partition,
    drop_contaminated,
    find_leaks,
)
from cropledger.llm.queries import benchmark_contamination, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_sentence,
    table,
    collect_sorted,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())


def shingles(tokens: list[str], size: int) -> set[tuple]:
    return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}


def brute_force_leaks(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    tokenized_items = [
        (key, min(len(tokens), 5), tokens)
        for key, text in items
        if (tokens := words(text))
    ]
    item_shingles = [
        (key, size, shingles(tokens, size)) for key, size, tokens in tokenized_items
    ]
    leaks = []
    for doc_id, text in docs:
        doc_shingles = {
            size: shingles(words(text), size)
            for size in {size for _, size, _ in item_shingles}
        }
        scores = (
            (key, len(ngrams & doc_shingles[size]) / len(ngrams))
            for key, size, ngrams in item_shingles
        )
        leaks += [
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= 0.8
        ]
    return sorted(leaks)


@pytest.mark.parametrize("block_bytes", [30_000, 64 << 20])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = Random(11)
    items = [
        generate_sentence(rng, length)
        for length in (5, 6, 8, 12, 14, 20, 33, 64, 69, 150, 700) * 3
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 5:
        variant = replace_random_words(rng, item, rng.randint(0, 1 + len(item) // 130))
        midpoint = variant.find(" ", len(variant) // 2)
        split_variant = (
            f"{variant[:midpoint]} {generate_sentence(rng, 900)} {variant[midpoint:]}"
        )
        variant = rng.choice(
            [variant, variant.upper().replace(" ", "!! | "), split_variant]
        )
        texts.append(
            f"{generate_sentence(rng, rng.randint(0, 400))}\n{variant} {generate_sentence(rng, 30)}"
        )
    texts.append(f"{generate_sentence(rng, 200_000)} {items[0]} {items[4]}")
    docs = list(enumerate(texts))
    items = list(enumerate([*items, items[3], *EDGE_CASE_TEXTS]))
    benchmark_df = table(spark, items + items[:3], ITEMS_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, docs),
        benchmark_df,
        ContainmentConfig(block_bytes=block_bytes),
    )
    expected = brute_force_leaks(docs, items)
    assert collect_sorted(leaks_df.drop("text_hash")) == expected
    assert sum(containment < 0.9 for _, _, containment in expected) > 10


def test_finds_all_exact_substring_matches(spark):
    rng = Random(14)
    items = [
        "Who wrote Moby Dick?",
        "Zugzwang",
        "E=mc2",
        "谁写了《白鲸》这本小说？",
        "東京タワー",
        "ใครเขียน",
    ]
    items += [
        "Which of the nine planets has the most known moons?",
        "Où est né Molière ?",
    ]
    wrappers = [
        "{}",
        "<p>{}</p>",
        json.dumps({"q": "@"}).replace("@", "{}"),
        "|1|{}|B|",
        "问：{}答",
    ]
    snippets = [wrapper.replace("{}", item) for item in items for wrapper in wrappers]
    texts = [
        f"{generate_sentence(rng, 2000)}\n{snippet}\n{generate_sentence(rng, 40)}"
        for snippet in snippets
    ]
    texts += [
        *snippets,
        "Who wrote Moby's Dick?",
        "Who",
        "谁写了这本小说？",
        generate_sentence(rng, 500),
    ]
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).drop("text_hash")
    assert collect_sorted(leaks_df) == [
        (doc_id, item_id, 1.0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item in text
    ]
    long_item_leaks_df = find_leaks(
        make_documents_df(spark, enumerate(snippets)),
        benchmark_df,
        ContainmentConfig(min_words=3),
    )
    assert collect_sorted(long_item_leaks_df.select("item_id").distinct()) == [
        (0,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_containment_ties_break_by_highest_item_id(spark, tmp_path):
    make_documents_df(spark, [(1, "a b c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [(4, "a b"), (9, "c")], ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted(benchmark_contamination(spark, str(tmp_path))) == [
        (1, True, 2, 9, 1.0)
    ]


def test_memory_is_bounded_when_items_and_documents_share_boilerplate():
    rng = Random(13)
    boilerplate = generate_sentence(rng, 20)
    items = [f"{boilerplate} {generate_sentence(rng, 20)}" for _ in range(2000)]
    texts = [f"{boilerplate} {generate_sentence(rng, 30)}" for _ in range(200)]
    texts.append(f"{boilerplate} " * 300 + items[7])
    index = _build_index(
        pa.table({"item_id": range(len(items)), "text": items}), ContainmentConfig()
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        leak_batches = list(_search_partition([batch], index, ContainmentConfig()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    leaks = pa.Table.from_batches(leak_batches).to_pylist()
    assert leaks == [{"doc_id": 200, "item_id": 7, "containment": 1.0}]
    assert peak_bytes < 20 << 20


def test_drops_only_contaminated_rows(spark, no_broadcasts):
    item = generate_sentence(Random(12), 20)
    rows = [
        (1, f"a {item} b"),
        (1, f"a {item} b"),
        (1, "clean"),
        (None, item),
        (None, "x"),
        (2, None),
    ]
    benchmark_df = table(spark, [(None, item), (5, "b")], ITEMS_SCHEMA)
    clean_df = drop_contaminated(
        add_conflicting_columns(make_documents_df(spark, rows)), benchmark_df
    )
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (None, "x"),
        (1, "clean"),
        (2, None),
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_leaks(
            make_documents_df(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents_df(spark, [(1, "")]), table(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_contamination_query_matches_brute_force(spark, small_folder):
    docs = collect_sorted(
        read_table(spark, small_folder, "documents").select("doc_id", "text")
    )
    leaks = brute_force_leaks(
        docs, collect_sorted(read_table(spark, small_folder, "benchmark"))
    )
    leak_counts = [
        (doc_id, sum(leak[0] == doc_id for leak in leaks)) for doc_id, _ in docs
    ]
    result_df = benchmark_contamination(spark, small_folder).select(
        "doc_id", "n_items", "contaminated"
    )
    assert leaks and collect_sorted(result_df) == [
        (doc_id, count, count > 0) for doc_id, count in leak_counts
    ]
