"""Deduplicate boilerplate lines, such as footers and notices, that appear in many documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from cropledger.functions.text import trim_text
from cropledger.llm.frames import (
    ascii_lower,
    estimate_file_count,
    select_id_and_text,
    repartition_for_write,
    with_join_hint,
    or_empty,
    materialize,
    get_unique_column_name,
)
from cropledger.llm.line_index import LineIndex
from cropledger.sources.scratch import staged, temporary_folder

MIN_CHARS = 40
MIN_DOCS = 5


def _split_lines(text: Column | str) -> Column:
    return split(or_empty(text), "\n")


def hash_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and a 128-bit ``line_hash`` per long line.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A-Z. A line counts as long if it has at least ``min_chars`` code points after trimming.
    """
    return (
        select_id_and_text(docs, id_col, text_col)
        .withColumn("text_hash", xxhash64("text"))
        .select(
            "doc_id",
            "text_hash",
            posexplode(_split_lines("text")).alias("line_no", "line"),
        )
        .withColumn("line", trim_text("line"))
        .filter(length("line") >= min_chars)
        .withColumn("line_hash", unhex(md5(ascii_lower("line"))))
        .drop("line")
    )


def find_duplicate_lines(
    lines: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return, for each document, the ``line_nos`` of frequent lines owned by another document.

    ``lines`` is the output of ``hash_lines`` and must be in ``index``. The result is materialized.
    """
    frequent = index.entries().filter(col("n_docs") >= min_docs)
    with staged(repartition_for_write(frequent, frequent)) as staged_frequent:
        duplicates = (
            lines.join(with_join_hint(staged_frequent), "line_hash")
            .filter(~col("doc_id").eqNullSafe(col("owner")))
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("line_nos"))
        )
        return materialize(repartition_for_write(duplicates, lines), "surplus-lines")


def remove_lines(
    docs: DataFrame,
    duplicates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduped",
) -> DataFrame:
    """Add a struct column of ``text`` with ``duplicates`` removed, ``n_lines`` and ``n_dropped``."""
    removal_col = get_unique_column_name(docs, "cut")
    lines_col = get_unique_column_name(docs, "lines")
    removals = with_join_hint(duplicates.select(struct("*").alias(removal_col)))
    join_condition = docs[id_col].eqNullSafe(col(removal_col)["doc_id"]) & (
        xxhash64(or_empty(docs[text_col])) == col(removal_col)["text_hash"]
    )
    dropped_line_nos = col(removal_col)["line_nos"]
    kept_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_line_nos
    )
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    result = struct(
        coalesce(deduped_text, docs[text_col]).alias("text"),
        size(lines_col).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped_line_nos), lit(0))
        .cast("bigint")
        .alias("n_dropped"),
    )
    return (
        docs.join(removals, join_condition, "left")
        .withColumn(lines_col, _split_lines(docs[text_col]))
        .withColumn(output_col, result)
        .drop(*{removal_col, lines_col} - {output_col})
    )


def _split_by_id_range(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield batches of roughly equal line count, split by id range in descending order."""
    quantiles = [n / n_batches for n in range(n_batches)]
    boundaries = (
        lines.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or []
    )[1:]
    for boundary in reversed(boundaries):
        yield lines.filter(col("doc_id") > boundary)
        lines = lines.filter(col("doc_id") <= boundary)
    yield lines


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduped",
) -> DataFrame:
    """Remove each long line found in at least ``min_docs`` documents from all but its owner.

    The owner is the document with the largest id that contains the line. The corpus is loaded into
    a new ``LineIndex`` in ``n_batches`` integer id ranges, in descending order; the batch count
    does not affect the result. ``output_col`` is added or replaced as described in
    ``remove_lines``. All rows and other columns are preserved.

    Null or empty text counts as one empty line and is left unchanged. The owner keeps every
    occurrence of a line, while other documents may become empty. Rows with the same id count as one
    document. Rows with a null id are not counted and never own a line. Empty input returns no rows.
    """
    spark = docs.sparkSession
    with (
        staged(hash_lines(docs, min_chars, id_col, text_col)) as lines,
        temporary_folder(spark, "line-index") as folder,
    ):
        index = LineIndex(spark, folder, buckets=estimate_file_count(lines))
        for batch_no, batch in enumerate(_split_by_id_range(lines, n_batches)):
            index.add(batch_no, batch)
        duplicates = find_duplicate_lines(lines, index, min_docs)
    return remove_lines(docs, duplicates, id_col, text_col, output_col)
