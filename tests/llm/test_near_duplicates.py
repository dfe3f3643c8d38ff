"""Test BagMinHash against exact weighted Jaccard and clustering against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from cropledger.llm import near_duplicates
from cropledger.llm.bag_minhash import (
    Bags,
    compute_parity_bitmaps,
    compute_signatures,
    weighted_jaccard,
)
from cropledger.llm.bucket_tiles import find_connecting_pairs, remaining_pairs
from cropledger.llm.frames import materialize
from cropledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    count_cross_class_occurrences,
)
from cropledger.llm.queries import duplicate_classes, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_sentence,
    get_shuffle_write_bytes,
    collect_sorted,
    add_conflicting_columns,
)


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows: list[tuple]) -> list[tuple[int, int]]:
    bags, clusters = {doc_id: bag(text) for doc_id, text in rows}, {
        n: n for n, _ in rows
    }
    for left_id, right_id in combinations(bags, 2):
        low, high = sorted((clusters[left_id], clusters[right_id]))
        if low != high and jaccard_similarity(bags[left_id], bags[right_id]) >= 0.8:
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return sorted(clusters.items())


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 5000, "b": 70}, {"a": 3100, "b": 900, "c": 1}),
        (
            {f"w{n}": 1 for n in range(300)},
            {f"w{n}": 1 + n % 2 for n in range(50, 400)},
        ),
        ({"a": 2}, {"b": 2}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    bags = Bags.of(
        pa.array([" ".join(counts.elements()) for counts in (left, right)]), 1
    )
    left_signature, right_signature = compute_signatures(bags, 20_000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        jaccard_similarity(left, right), abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = Random(7)
    texts = [generate_sentence(rng, rng.randint(1, 200)) for _ in range(100)] + [""]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(Bags.of(pa.array([text]), 5), 160)[0] == signature
        ).all()


def test_weighted_jaccard_is_exact_and_bitmap_distance_is_lower_bound():
    rng = Random(8)
    left_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(200)]
    right_texts = [replace_random_words(rng, text, 1) for text in left_texts]
    left_bags, right_bags = (
        Bags.of(pa.array(texts), 5) for texts in (left_texts, right_texts)
    )
    similarities = weighted_jaccard(left_bags, right_bags)
    bitmaps = zip(compute_parity_bitmaps(left_bags), compute_parity_bitmaps(right_bags))
    for left, right, similarity, (left_bitmap, right_bitmap) in zip(
        map(bag, left_texts), map(bag, right_texts), similarities, bitmaps
    ):
        assert similarity == jaccard_similarity(left, right)
        hamming_distance = (
            int.from_bytes(left_bitmap, "big") ^ int.from_bytes(right_bitmap, "big")
        ).bit_count()
        assert hamming_distance <= (left - right).total() + (right - left).total()


@pytest.mark.parametrize("block_size", [1, 4, 256])
def test_clusters_match_brute_force(spark, no_broadcasts, block_size):
    rng, texts = Random(9), list(EDGE_CASE_TEXTS)
    for length in (20, 60, 130, 132, 260):
        variants = [generate_sentence(rng, length)]
        for _ in range(35):
            base_text = rng.choice(variants) + rng.choice(["", "", " and three more"])
            variants.append(
                replace_random_words(rng, base_text, rng.randint(0, 2 + length // 40))
            )
        texts += variants
    shared_passage = generate_sentence(rng, 80)
    repeated_phrase = generate_sentence(rng, 10) + " "
    texts += [
        f"{shared_passage} {generate_sentence(rng, rng.randint(5, 20))}"
        for _ in range(40)
    ]
    texts += [
        repeated_phrase * 10,
        repeated_phrase * 12,
        repeated_phrase * 40,
        "ONE",
        "one two",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_size=block_size)
    )
    assert collect_sorted(clusters_df) == brute_force_clusters(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_sorted(cluster_near_duplicates(make_documents_df(spark, rows))) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_large_cluster_generates_linear_number_of_candidate_pairs(spark):
    ids_df = spark.range(3000).toDF("doc_id")
    members_df = ids_df.selectExpr(
        "*", "explode(sequence(1L, 8L)) AS bucket", "3000 AS bucket_size"
    )
    sketches_df = ids_df.selectExpr(
        "*", "50L AS size", "unhex(repeat('00', 32)) AS bitmap"
    )
    assert (
        2999
        <= find_connecting_pairs(members_df, sketches_df, 0.8, 100).count()
        <= 3 * 3000
    )
    labelled_df = members_df.selectExpr(
        "*", "if(doc_id = 7, 7, 0) AS class_id", "true AS can_be_smaller"
    )
    assert remaining_pairs(labelled_df, sketches_df, 0.8, 100).count() == 2999


def test_counts_only_occurrences_shared_across_clusters(spark):
    docs_df = spark.sql(
        """VALUES (1, array(1, 2, 3, 4)), (1, array(1, 2, 4, 5)), (2, array(1, 5, 6)), (3, array(7))
           AS t(class_id, occurrences)"""
    )
    assert collect_sorted(count_cross_class_occurrences(docs_df)) == [
        (1, 2),
        (2, 2),
        (3, 0),
    ]


def test_shared_passages_and_edited_copies_skip_pairwise_search(spark, monkeypatch):
    def spy_remaining_pairs(members_df, *args):
        searched_ids.extend(
            collect_sorted(
                members_df.filter("can_be_smaller").select("doc_id").distinct()
            )
        )
        return remaining_pairs(members_df, *args)

    rng, searched_ids = Random(16), []
    monkeypatch.setattr(near_duplicates, "remaining_pairs", spy_remaining_pairs)
    original = generate_sentence(rng, 200)
    shared_passage = generate_sentence(rng, 100)
    texts = [replace_random_words(rng, original, 4) for _ in range(600)] + [original]
    texts += [
        f"{shared_passage} {generate_sentence(rng, rng.randint(18, 40))}"
        for _ in range(600)
    ]
    clusters = collect_sorted(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert clusters == [(doc_id, doc_id * (doc_id > 600)) for doc_id in range(1201)]
    assert not searched_ids


def test_shuffle_bytes_per_doc_are_constant_in_cluster_size_and_linear_in_doc_length(
    spark, no_broadcasts
):
    def measure_shuffle_bytes_per_doc(n_copies: int, n_words: int) -> float:
        rng = Random(n_copies)
        original = generate_sentence(rng, n_words)
        texts = [replace_random_words(rng, original, 1) for _ in range(n_copies)]
        texts += [replace_random_words(rng, original, n_words // 22) for _ in range(5)]
        docs_df = materialize(make_documents_df(spark, enumerate(texts)), "copies")
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            cluster_near_duplicates(docs_df).filter("class_id = 0").count() == n_copies
        )
        return (get_shuffle_write_bytes(spark) - bytes_before) / n_copies

    baseline = measure_shuffle_bytes_per_doc(1900, 250)
    assert measure_shuffle_bytes_per_doc(2600, 250) == pytest.approx(baseline, rel=0.15)
    assert measure_shuffle_bytes_per_doc(1900, 1000) < 4 * baseline


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rng = Random(10)
    text = generate_sentence(rng, 200)
    other_text = generate_sentence(rng, 200)
    long_text = generate_sentence(rng, 160_000)
    rows = [
        (5, text),
        (5, text),
        (6, replace_random_words(rng, text, 1)),
        (7, other_text),
        (None, text),
    ]
    rows += [
        (8, None),
        (9, ""),
        (10, long_text),
        (11, replace_random_words(rng, long_text, 500)),
    ]
    rows += [(12, long_text[:300_000] + generate_sentence(rng, 100_000)), (None, text)]
    rows += [(7, generate_sentence(rng, 50))]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert [row[0] for row in collect_sorted(deduplicated_df.select("doc_id"))] == [
        None,
        None,
        5,
        7,
        7,
        8,
        10,
        12,
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_folder):
    rows = collect_sorted(
        read_table(spark, small_folder, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, label, doc_id == label) for doc_id, label in brute_force_clusters(rows)
    ]
    assert collect_sorted(duplicate_classes(spark, small_folder)) == expected
