"""Run the corpus operators with production settings on a folder of ``<table>.parquet`` files.

Each query reduces the operator's texts or token ids to counts and checksums, so that its result is
a small audit record of the run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count_distinct,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from cropledger.execution import repartition_small_scan
from cropledger.llm.decontamination import find_leaks
from cropledger.llm.frames import create_literal_table, or_empty
from cropledger.llm.language_id import (
    LanguageProfiles,
    detect_language,
    train_language_profiles,
)
from cropledger.llm.lexical_search import search
from cropledger.llm.license_scan import scan_licenses
from cropledger.llm.line_dedup import dedup_lines
from cropledger.llm.near_duplicates import cluster_near_duplicates
from cropledger.llm.packing import WINDOW, assemble_sequences, place_pieces
from cropledger.llm.quality import clean_lines, is_short_or_repetitive, text_statistics
from cropledger.llm.secret_examples import generate_synthetic_findings
from cropledger.llm.secret_scan import SecretModel, find_secrets, train_secret_model
from cropledger.llm.sharding import assign_shards
from cropledger.llm.tokenizing import TokenizerConfig, tokenize_into_pieces
from cropledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from cropledger.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
N_SHARDS = 40

# (host, path, verdict) rules for the ``pages`` table.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_columns)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages are allowed by default."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).drop("url")


def secrets_in_documents(
    spark: SparkSession, folder: str, model: SecretModel | None = None
) -> DataFrame:
    """Return the position, length and score of each secret, using ``source`` as the document path.

    If no ``model`` is given, one is trained on the output of ``generate_synthetic_findings``.
    """
    model = model or train_secret_model(generate_synthetic_findings(spark))
    docs = _read_documents(spark, folder, "source")
    return find_secrets(docs, model, path_col="source").drop("text_hash")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses matched by exact phrase, and those matched by any method.

    The score is 1 for an exact phrase match, otherwise the highest template containment, or 0.
    """
    phrases = col("phrases")
    notices = col("notices")
    has_phrase = (size(phrases) > 0).cast("double")
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        _join_distinct_labels(phrases["label"]).alias("base_labels"),
        _join_distinct_labels(concat(phrases["label"], notices["label"])).alias(
            "labels"
        ),
        greatest(has_phrase, array_max(notices["containment"])).alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, whether they alone reject it, and if it is kept."""
    cleaned_df = clean_lines(_read_documents(spark, folder))
    fails_base_filter = is_short_or_repetitive(col("counts"))
    return cleaned_df.withColumn("counts", text_statistics("text")).select(
        "doc_id",
        "counts.*",
        fails_base_filter.alias("base_failed"),
        (~fails_base_filter & col("cleaned.passed")).alias("kept"),
        size(array_compact("cleaned.faults")).cast("bigint").alias("n_removed_lines"),
        "cleaned.lost_share",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards, with its position as ``slot``."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", crc32(or_empty("text")).alias("text_crc32")
    )
    return assign_shards(
        docs, create_scratch_folder(spark, "slot-maps"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_profiles_on_training_fold(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles on 80% of the documents, holding out the rest for evaluation."""
    return train_language_profiles(docs.filter(~_is_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out."""
    docs = _read_documents(spark, folder, "lang")
    language = detect_language("text", train_profiles_on_training_fold(docs))
    return docs.select("doc_id", language.alias("language")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return dedup_lines(_read_documents(spark, folder)).select(
        "doc_id",
        "deduped.n_lines",
        "deduped.n_dropped",
        sha2(or_empty("deduped.text"), 256).alias("kept_sha256"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    clusters = cluster_near_duplicates(_read_documents(spark, folder))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and top item by containment.

    Ties are broken by the highest item id.
    """
    docs = _read_documents(spark, folder)
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    leaks_per_doc = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        F.max(struct("containment", "item_id")).alias("worst"),
    )
    return docs.join(leaks_per_doc, "doc_id", "left").select(
        "doc_id",
        col("worst").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.item_id",
        "worst.containment",
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, TokenizerConfig(path, END_OF_DOCUMENT, by_word=True), WINDOW
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    pieces = _tokenize_documents(docs, tokenizer_dir).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(pieces, WINDOW)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each sequence's padded token ids, packed with the settings of ``packing_layout``."""
    return assemble_sequences(
        place_pieces(_tokenize_documents(docs, tokenizer_dir), WINDOW), WINDOW
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return one row per piece."""
    return packing_layout(_read_documents(spark, folder))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    items = read_table(spark, folder, "benchmark")
    hits = search(_read_documents(spark, folder), items, query_id_col="item_id")
    return hits.withColumnRenamed("query_id", "item_id")
