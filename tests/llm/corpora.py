"""Builders and assertions for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropledger.llm.frames import create_literal_table

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"),
    "bb": ("sch", "ung", "ber", "keit", "zü", "pf", "öl", "ach"),
    "cc": ("да", "ни", "ост", "пр", "ль", "же", "ки", "во"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\n",
    "one",
    "1 2 3",
    "İß 😀 é\u0301\u00a0x\u3000y",
    "a\r\nb\x0bc\x00d",
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "lines cut faults found gaps words blocks bucket score count row piece text_hash line_hash "
    "record_hash class_id leads n_rows item_id containment spans features"
).split()


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_sentence(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate a sentence of ``num_words`` random words."""
    return " ".join(words(rng, num_words, language)) + "."


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with random tokens."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with ``rows`` spread over several partitions."""
    return create_literal_table(spark, rows, schema).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES``, with its own name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the result is non-empty and the ``add_conflicting_columns`` values are intact."""
    assert collect_sorted(result_df.select(CONFLICTING_COLUMN_NAMES).distinct()) == [
        tuple(CONFLICTING_COLUMN_NAMES)
    ]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in this local-mode session."""
    executor_metrics = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_metrics.metricRegistry().counter("shuffleBytesWritten").getCount()


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the plan has no Python or Arrow operators, Cartesian products or nested loops."""
    plan = get_physical_plan(df)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]
