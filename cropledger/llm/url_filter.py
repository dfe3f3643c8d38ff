"""Filter pages using allow and block rules on URL host and path.

Reversing the host labels turns ``www.example.org`` into ``org.example.www.``, so both subdomains
and subpaths can be matched by prefix. The first pass finds all rule hosts that match each URL, and
the second finds the longest matching rule path for each of those hosts. The rules table is never
broadcast, so it can hold millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
    when,
)

from cropledger.llm.frames import ascii_lower, with_join_hint, or_empty, materialize
from cropledger.llm.prefix_sweep import match_prefixes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _host_key(host: Column | str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    return concat(host_key, lit("?"), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules by host and path; ``block`` sorts last, so wins conflicts."""
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    )
    return (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(ascii_lower("host").alias("host"), or_empty("path").alias("path"))
        .agg(F.max(verdict).alias("verdict"))
        .withColumn("host_key", _host_key("host"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the best-matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest combined host and path takes
    precedence, with ties going to the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rows are
    deduplicated on id and URL. Rules without a host or verdict are ignored, a rule without a path
    matches every path, and conflicting rules resolve to ``block``. URLs are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"))
    rules = materialize(_normalize_rules(rules), "url-rules")
    rule_hosts = rules.selectExpr("host_key AS prefix", "host_key AS value").distinct()
    host_matches = match_prefixes(urls, _host_key(url_host("url")), rule_hosts).select(
        "page_id", "url", explode_outer("matches").alias("host_key")
    )

    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    rule_paths = rules.select(
        _path_key("host_key", "path").alias("prefix"), ranked_rule.alias("value")
    )
    path_key = _path_key("host_key", url_path("url"))
    return (
        match_prefixes(materialize(host_matches, "url-hosts"), path_key, rule_paths)
        .groupBy("page_id", "url")
        .agg(F.max(try_element_at("matches", lit(-1))).alias("best"))
        .select(
            "page_id",
            "url",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows of ``pages``, unchanged, whose URL is not blocked by ``apply_url_rules``."""
    verdicts = apply_url_rules(pages, rules, default, url_col, url_col)
    blocked = materialize(
        verdicts.filter(col("verdict") == BLOCK).select("url"), "blocked-urls"
    )
    return pages.join(
        with_join_hint(blocked), pages[url_col].eqNullSafe(blocked["url"]), "left_anti"
    )
