"""Format conversations of typed parts as training text, using only built-in Spark functions.

Visitors flatten each message into pieces: a header, escaped texts and placeholders, and an
end-of-turn marker. A cumulative sum gives each piece's offset in the conversation text, from which
the loss spans and attachment positions are derived. Messages are shuffled once; only those in long
conversations are first numbered with a range sort so that they can be split into segments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from cropledger.llm.chat_template import ChatTemplate
from cropledger.llm.content_parts import TEXT, AttachmentTokenCounter
from cropledger.llm.frames import with_join_hint, or_empty, materialize
from cropledger.sources.scratch import staged

_SEGMENT_KEY = ["conv_id", "segment", "is_whole"]


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for conversation formatting and loss masking.

    Attributes:
        template: The chat template that defines the control strings.
        tokens: Counts the tokens that each attachment expands to.
        learnt_roles: Roles whose text is included in the loss. Placeholders are always excluded.
        learn_turn_end: Whether the loss also includes the end-of-turn markers of those roles.
        segment_turns: Maximum turns per segment. Longer conversations are split so that no task
            has to hold an entire one.
    """

    template: ChatTemplate = ChatTemplate()
    tokens: AttachmentTokenCounter = AttachmentTokenCounter()
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    segment_turns: int = 256


def _build_piece(
    text: Column, in_loss: Column | bool = False, attachment: Column | None = None
) -> Column:
    return struct(
        text.alias("text"),
        lit(in_loss).alias("is_learnt"),
        lit(attachment).alias("attachment"),
    )


def _is_text(part: Column) -> Column:
    return coalesce(part["type"], lit(TEXT)) == TEXT


def _flatten_message(role: Column, parts: Column, chat_format: ChatFormat) -> Column:
    """Flatten a message into an ordered array of pieces."""
    template = chat_format.template
    in_loss = role.isin(list(chat_format.learnt_roles))

    def part_to_pieces(part: Column, index: Column) -> Column:
        attachment = struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            chat_format.tokens.visit(part).alias("n_tokens"),
        )
        is_text = _is_text(part)
        content_piece = _build_piece(
            template.visit(part), in_loss & is_text, when(~is_text, attachment)
        )
        follows_text = is_text & (index > 0) & _is_text(get(parts, index - 1))
        text_break = when(follows_text, _build_piece(lit(template.text_break)))
        return array_compact(array(text_break, content_piece))

    return concat(
        array(_build_piece(template.header(role))),
        flatten(transform(parts, part_to_pieces)),
        array(
            _build_piece(
                lit(template.turn_end), in_loss & lit(chat_format.learn_turn_end)
            )
        ),
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "parts"]


def _add_row_positions(partitioned_df: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` positions that a row's duplicates span in its conversation.

    Rows are numbered within each range partition, then offset by the conversation's turn count in
    earlier partitions.
    """
    keyed_df = partitioned_df.withColumn("run", struct("conv_id", "range"))
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("run.conv_id").orderBy("run.range")
    )
    run_counts_df = keyed_df.groupBy("run").agg(F.sum("copies").alias("turns"))
    position_in_run = F.sum("copies").over(
        Window.partitionBy("run").orderBy(*_turn_order())
    )
    return (
        keyed_df.join(
            run_counts_df.select(
                "run", (cumulative_turns - col("turns")).alias("earlier")
            ),
            "run",
        )
        .withColumn("last", col("earlier") + position_in_run - 1)
        .withColumn("first", expr("last - copies + 1"))
    )


def _split_into_segments(messages_df: DataFrame, segment_size: int) -> DataFrame:
    """Assign ``segment_size`` rows per ``segment``, even with duplicate rows or turn numbers."""
    partitioned_df = (
        messages_df.groupBy(messages_df.columns)
        .agg(count("*").alias("copies"))
        .repartitionByRange("conv_id", *_turn_order())
        .withColumn("range", spark_partition_id())
    )
    segments = expr(
        f"explode(sequence(first DIV {segment_size}, last DIV {segment_size}))"
    )
    with staged(partitioned_df) as staged_df:
        segmented_df = materialize(
            _add_row_positions(staged_df).withColumn("segment", segments),
            "long-conversations",
        )
    bounds_sql = f"greatest(first, segment * {segment_size}), least(last, segment * {segment_size} + {segment_size - 1})"
    return segmented_df.selectExpr(
        *messages_df.columns, "segment", f"explode(sequence({bounds_sql}))"
    ).drop("col")


def _assign_segments(messages_df: DataFrame, segment_size: int) -> DataFrame:
    """Add ``segment`` and ``is_whole``. Long conversations are detected from the id column only."""
    counts_df = messages_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(counts_df.filter(col("count") > segment_size), "long-ids")
    join_args = with_join_hint(long_ids_df), col("conv_id").eqNullSafe(col("long_id"))
    unsegmented_df = messages_df.join(*join_args, "left_anti").selectExpr(
        "*", "0L segment", "true is_whole"
    )
    if long_ids_df.isEmpty():
        return unsegmented_df
    segmented_df = _split_into_segments(
        messages_df.join(*join_args, "left_semi"), segment_size
    )
    return unsegmented_df.unionByName(segmented_df.withColumn("is_whole", lit(False)))


def _collect_sorted_pieces(condition: Column, *fields: Column | str) -> Column:
    """Collect ``start`` and ``fields`` of the pieces matching ``condition``, sorted by offset."""
    return sort_array(collect_list(when(condition, struct("start", *fields))))


def format_conversations(
    messages_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
) -> DataFrame:
    """Return one formatted row per conversation, or per segment of a long one, with columns:

    - ``conv_id``, ``is_whole`` and the zero-based ``segment``;
    - ``n_turns`` and the formatted ``text``;
    - ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each loss span;
    - ``attachments``: the ``start``, ``turn``, ``type``, ``uri`` and ``n_tokens`` of each
      placeholder in order, and ``attachment_tokens``, the sum of ``n_tokens``.

    Each input row is one turn and is never truncated or deduplicated. Ties on turn number are
    broken by role and content, and null turn numbers sort last. A null role is treated as empty,
    and null or empty texts and part lists add no content. Rows with a null id form a single
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    parts = F.filter(
        messages_df[parts_col], lambda part: ~_is_text(part) | (part["text"] != "")
    )
    normalized_df = messages_df.select(
        messages_df[id_col].alias("conv_id"),
        messages_df[turn_col].cast("bigint").alias("turn"),
        or_empty(messages_df[role_col]).alias("role"),
        coalesce(parts, array()).alias("parts"),
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    turn_window = segment_window.orderBy(*_turn_order())
    cumulative_window = segment_window.orderBy("turn_no", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pieces_df = (
        _assign_segments(normalized_df, chat_format.segment_turns)
        .withColumn("turn_no", row_number().over(turn_window))
        .select(
            "*",
            posexplode_outer(_flatten_message(col("role"), col("parts"), chat_format)),
        )
        .select(*_SEGMENT_KEY, "turn", "turn_no", "pos", "col.*")
        .withColumn("length", F.length("text").cast("bigint"))
        .withColumn("start", F.sum("length").over(cumulative_window) - col("length"))
    )
    return pieces_df.groupBy(*_SEGMENT_KEY).agg(
        F.max("turn_no").cast("bigint").alias("n_turns"),
        array_join(_collect_sorted_pieces(lit(True), "text")["text"], "").alias("text"),
        _collect_sorted_pieces(col("is_learnt"), "length").alias("loss_spans"),
        _collect_sorted_pieces(isnotnull("attachment"), "turn", "attachment.*").alias(
            "attachments"
        ),
        coalesce(F.sum("attachment.n_tokens"), lit(0)).alias("attachment_tokens"),
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        start, length = (span[name].cast("int") for name in ("start", "length"))
        return template.unescape(substr(text, start + 1, length))

    return array_join(transform(loss_spans, extract_span), "")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests and counts from only the formatted text and loss spans.

    ``turns_sha256`` hashes each turn's role, newline, text and newline, and ``loss_sha256`` hashes
    the loss text, so both can be validated against the source. SHA-256 digests cannot be merged, so
    this is the only place where the segments of a long conversation are reassembled.
    """

    def serialize_turn(turn: Column) -> Column:
        content = array_join(turn["parts"]["text"], "")
        return concat(turn["role"], lit("\n"), content, lit("\n"))

    def concat_segments(name: str) -> Column:
        segments = sort_array(collect_list(struct("segment", name)))
        return array_join(segments[name], "").alias(name)

    parsed_df = formatted_df.withColumn("turns", template.parse(col("text"))).select(
        *_SEGMENT_KEY,
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transform("turns", serialize_turn), "").alias("transcript"),
        extract_loss_text(col("text"), col("loss_spans"), template).alias("learnt"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    grouped_segments = parsed_df.filter("NOT is_whole").groupBy("conv_id")
    return (
        parsed_df.filter("is_whole")
        .drop("segment", "is_whole")
        .unionByName(
            grouped_segments.agg(
                *sums, concat_segments("transcript"), concat_segments("learnt")
            )
        )
        .select(
            "conv_id",
            "n_turns",
            sha2("transcript", 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            sha2("learnt", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
