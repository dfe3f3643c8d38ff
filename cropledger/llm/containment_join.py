"""Exact set-similarity join between text blocks and templates, based on containment.

A block contains a template of ``n`` tokens if they share at least
``min_overlap = ceil(threshold * n)`` tokens. With all tokens in one global order, rarest first,
three lossless filters leave few candidate pairs to verify (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection"):

- prefix: the first shared token is among the template's first ``n - min_overlap + 1``;
- length: the block has at least ``min_overlap`` tokens;
- position: the block has at least ``min_overlap`` tokens from the first shared token onward.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    arrays_overlap,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from cropledger.llm.frames import collection_literal, create_literal_table

# Broadcast the template prefixes up to this many tokens; above it, use a shuffle hash join.
_BROADCAST_PREFIX_TOKENS = 200_000


def _rank_tokens_by_rarity(
    blocks_df: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Rank the vocabulary tokens by the number of blocks that contain them, rarest first."""
    vocabulary_df = create_literal_table(
        blocks_df.sparkSession, zip(sorted(vocabulary)), "token string"
    )
    token_counts_df = (
        blocks_df.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(
        token_counts_df.join(vocabulary_df, "token", "left_semi").collect()
    )
    sorted_tokens = sorted(
        vocabulary, key=lambda token: (frequency.get(token, 0), token)
    )
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Join each block to every template whose containment in the block is at least ``threshold``.

    ``blocks_df`` must have a ``tokens`` array of distinct values. The result has its columns
    followed by ``template`` (an index into ``templates``), ``shared`` (the ranks of the shared
    tokens) and the exact ``containment``. Empty templates and blocks with null or empty tokens
    never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rank_by_token = _rank_tokens_by_rarity(blocks_df, set().union(*templates))
    ranked_templates = [
        sorted({rank_by_token[token] for token in template}) for template in templates
    ]
    min_overlaps = [
        max(math.ceil(threshold * len(ranks) - 1e-9), 1) for ranks in ranked_templates
    ]
    prefix_tokens = [
        (rank, template_idx, position, min_overlaps[template_idx])
        for template_idx, ranks in enumerate(ranked_templates)
        for position, rank in enumerate(
            ranks[: len(ranks) - min_overlaps[template_idx] + 1]
        )
    ]
    prefixes_df = create_literal_table(
        blocks_df.sparkSession,
        prefix_tokens,
        "rank int, template int, template_at int, needed int",
    ).hint(
        "broadcast"
        if len(prefix_tokens) <= _BROADCAST_PREFIX_TOKENS
        else "shuffle_hash"
    )

    rank_map = collection_literal(rank_by_token, "map<string, int>")
    global_min_overlap = min(min_overlaps, default=1)
    ranks = sort_array(
        array_compact(transform("tokens", lambda token: rank_map[token]))
    )
    block_prefix = F.slice(
        "ranks", 1, greatest(size("ranks") - global_min_overlap + 1, lit(0))
    )
    template_ranks = get(
        collection_literal(ranked_templates, "array<array<int>>"), "template"
    )
    shared_ranks = array_intersect(template_ranks, "ranks")
    return (
        blocks_df.filter(size("tokens") >= global_min_overlap)
        .select(struct("*").alias("block"), ranks.alias("ranks"))
        .select("*", posexplode(block_prefix).alias("block_at", "rank"))
        .join(prefixes_df, "rank")
        .filter(size("ranks") >= col("needed"))
        .filter(size("ranks") - col("block_at") >= col("needed"))
        # A pair joins once per shared prefix token. Keep the first to deduplicate without a shuffle.
        .filter(
            ~arrays_overlap(F.slice(template_ranks, 1, col("template_at")), "ranks")
        )
        .filter(size(shared_ranks) >= col("needed"))
        .select(
            "block.*",
            "template",
            shared_ranks.alias("shared"),
            (size(shared_ranks) / size(template_ranks)).alias("containment"),
        )
    )
