"""Quality filtering: remove lines that violate a rule, then drop documents that lost too much."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    right,
    size,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from cropledger.execution import with_column_no_pushdown
from cropledger.functions.text import trim_text
from cropledger.llm.batches import map_chunks
from cropledger.llm.frames import or_empty, get_unique_column_name
from cropledger.sources.scratch import staged_with_figures

MAX_REMOVED_FRACTION = 0.4

SYMBOLS = "#*$%&|<>"

_SENTENCE_MARKS = ".!?…。！？؟।"
_NAVIGATION_PATTERN = (
    "home|menu|search|log ?in|log ?out|sign (in|up|out)|register|next|previous|back to top|"
    "skip to (main )?content|read more|share|contact( us)?|about( us)?"
)
_BOILERPLATE_PATTERN = (
    "all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (use|service)|"
    "enable javascript|subscribe to our|click here|lorem ipsum"
)
# Language-independent footer markers: a copyright or trademark sign, or a line that is just a URL.
_FOOTER_PATTERN = r"[©®™]|\([cC]\) ?\d{4}|^(https?://|www\.)\S+$"

# Longer lines are treated as prose, even if they lack terminal punctuation or mention cookies.
_SHORT_LINE_MAX_CHARS = 200

LineRule = Callable[[Column], Column]


def _count_matches(line: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern))


def is_navigation(line: Column) -> Column:
    """Match a menu entry, or short items delimited by separators such as ``|`` and ``»``."""
    is_menu_entry = (length(line) <= 30) & line.rlike(
        rf"(?i)^\W*({_NAVIGATION_PATTERN})\W*$"
    )
    return is_menu_entry | (
        _count_matches(line, " [|>»›•·/] ") >= greatest(length(line) / 40, lit(2))
    )


def is_boilerplate(line: Column) -> Column:
    """Match a short line that contains a footer marker or an English boilerplate phrase."""
    has_marker = line.rlike(_FOOTER_PATTERN) | line.rlike(
        rf"(?i)\b({_BOILERPLATE_PATTERN})"
    )
    return (length(line) <= _SHORT_LINE_MAX_CHARS) & has_marker


def build_recurring_line_rule(
    docs: DataFrame,
    min_texts: int = 10,
    max_lines: int = 10_000,
    text_col: str = "text",
) -> LineRule:
    """Build a language-independent rule that matches short lines recurring across ``docs``.

    A line must appear in at least ``min_texts`` distinct texts and account for at least
    ``1 / max_lines`` of all short lines, so at most ``max_lines`` lines qualify. Remove
    near-duplicate documents first, or their lines will also count as recurring.
    """
    text = or_empty(docs[text_col])
    line_counts = (
        docs.select(
            xxhash64(text).alias("text"), explode(split(text, "\n")).alias("line")
        )
        .withColumn("line", trim_text("line"))
        .filter(length("line").between(1, _SHORT_LINE_MAX_CHARS))
        .groupBy(xxhash64("line").alias("line"))
        .agg(count_distinct("text").alias("n"))
    )
    with staged_with_figures(line_counts, total=F.sum("n")) as (staged_df, metrics):
        min_count = max(min_texts, (metrics.total or 0) / max_lines)
        frequent_hashes = [
            line_hash
            for line_hash, _ in staged_df.filter(col("n") >= min_count).collect()
        ]
    return lambda line: xxhash64(line).isin(frequent_hashes)


def is_badly_punctuated(line: Column) -> Column:
    """Match a line that lacks sentence punctuation or has too many symbols.

    Short lines must end with sentence punctuation; long lines may contain it anywhere.
    """
    ends_sentence = right(line, lit(4)).rlike(rf"[{_SENTENCE_MARKS}:][\"'”’»)\]]*$")
    is_prose = (length(line) > _SHORT_LINE_MAX_CHARS) & line.rlike(
        f"[{_SENTENCE_MARKS}]"
    )
    has_excess_symbols = _count_matches(
        line, f"[{SYMBOLS}]|[!?](?=[!?])"
    ) * 20 > length(line)
    return ~(ends_sentence | is_prose) | has_excess_symbols


LINE_RULES: Mapping[str, LineRule] = MappingProxyType(
    {
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
        "punctuation": is_badly_punctuated,
    }
)


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_fraction: float = MAX_REMOVED_FRACTION,
    text_col: str = "text",
    output_col: str = "cleaned",
) -> DataFrame:
    """Evaluate ``rules`` on each trimmed line of each text and remove the lines that violate one.

    Adds or replaces ``output_col``, a struct of ``text`` (the remaining text), ``faults`` (the
    first rule each line violates, or null), ``lost_share`` (the fraction of trimmed-line characters
    removed) and ``passed`` (whether that fraction is at most ``max_removed_fraction``).

    Blank lines never violate a rule. Null, empty or blank text counts as fully removed, and null
    becomes an empty string. Rows are evaluated independently, so duplicates get the same result
    and empty input produces empty output.
    """
    lines_col = get_unique_column_name(docs, "lines")
    violations_col = get_unique_column_name(docs, "faults")

    def find_first_violation(line: Column) -> Column:
        violation = when(line == "", lit(None).cast("string"))
        for name, rule in rules.items():
            violation = violation.when(rule(line), name)
        return violation

    def count_chars(lines: Column | str) -> Column:
        return aggregate(
            lines, lit(0), lambda total, line: total + length(trim_text(line))
        )

    valid_lines = F.filter(
        lines_col, lambda _, line_no: get(violations_col, line_no).isNull()
    )
    removed_lines = F.filter(
        lines_col, lambda _, line_no: get(violations_col, line_no).isNotNull()
    )
    removed_fraction = coalesce(
        try_divide(count_chars(removed_lines), count_chars(lines_col)), lit(1.0)
    )
    result = struct(
        array_join(valid_lines, "\n").alias("text"),
        col(violations_col).alias("faults"),
        removed_fraction.alias("lost_share"),
        (removed_fraction <= max_removed_fraction).alias("passed"),
    )
    split_df = docs.withColumn(lines_col, split(or_empty(docs[text_col]), "\n"))
    flagged_df = with_column_no_pushdown(
        split_df,
        violations_col,
        transform(transform(lines_col, trim_text), find_first_violation),
    )
    return flagged_df.withColumn(output_col, result).drop(
        *{lines_col, violations_col} - {output_col}
    )


def clean_and_filter_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_fraction: float = MAX_REMOVED_FRACTION,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``clean_lines``, with cleaned text and other columns unchanged."""
    cleaned_col = get_unique_column_name(docs, "cleaned")
    passed_df = clean_lines(
        docs, rules, max_removed_fraction, text_col, cleaned_col
    ).filter(col(cleaned_col)["passed"])
    return passed_df.withColumn(text_col, col(cleaned_col)["text"]).drop(cleaned_col)


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row. Column values must be below ``2**31``."""
    codes = columns[0]
    for column in columns[1:]:
        pairs = pa.array(codes.astype(np.int64) << 32 | column)
        codes = pairs.dictionary_encode().indices.to_numpy()
    return codes


def _count_repeated_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text's repeated trigrams, vectorized over a chunk of texts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = _factorize_rows(
        text_indices[starts],
        word_ids[starts],
        word_ids[starts + 1],
        word_ids[starts + 2],
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return pa.array(np.bincount(text_indices[is_repeated], minlength=len(texts)))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of exact counts over the full text, all 0 for null or empty text.

    Words are delimited by ASCII whitespace. ``n_words`` counts them and ``word_chars`` their code
    points. ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in trigrams that occur more than once.
    """
    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: trim_text(line) != "")
    # Most separators are already a single space, so this matches far less often than a word regex.
    normalized = trim(regexp_replace(text, r"\s\s+|[\t-\r]", " "))
    word_chars = length(replace(normalized, lit(" ")))
    counts = {
        "n_words": length(normalized) - word_chars + least(word_chars, lit(1)),
        "word_chars": word_chars,
        "n_symbols": _count_matches(text, f"[{SYMBOLS}]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": map_chunks(_count_repeated_words, "bigint", text),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def is_short_or_repetitive(
    statistics: Column, min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    """Check from ``text_statistics`` if a text is too short or repetitive to be worth cleaning."""
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words)
