"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit, transform

from cropledger.llm.chat_format import (
    ChatFormat,
    compute_conversation_digests,
    format_conversations,
)
from cropledger.llm.chat_template import ChatTemplate
from cropledger.llm.content_parts import (
    PARTS_TYPE,
    AttachmentTokenCounter,
    parts_from_json,
    plain_parts,
)
from cropledger.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    sort_nulls_first,
    get_physical_plan,
    table,
    collect_sorted,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = f"conv_id bigint, turn int, role string, parts {PARTS_TYPE}"
CUSTOM_TEMPLATE = ChatTemplate("$(u*", "^.+?", "😀#", reserved=("[INST]", "\n\t="))


def make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def make_text_messages_df(spark, rows: list[tuple]):
    turns_df = table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumn("parts", plain_parts(col("text")))


def generate_adversarial_text(rng: Random, template: ChatTemplate) -> str:
    """Return a random mix of control tokens, partial control tokens and special characters."""
    halves = [
        half for c in template.controls for half in (c[: len(c) // 2], c[len(c) // 2 :])
    ]
    fragments = [*template.controls, *halves, "\\", "\\\\", "$1", "\n", "é😀", " "]
    return "".join(rng.choices(fragments, k=rng.randint(1, 4)))


def compute_source_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return sort_nulls_first(digests)


def test_formats_text_loss_spans_and_attachments(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 29}
    audio = {"type": "audio", "uri": "purr.wav", "duration_ms": 2010}
    rows = [
        (1, 1, "assistant", [make_text_part("é</s>"), audio, make_text_part("a\\")]),
        (1, 0, "user", [image]),
    ]
    (result,) = format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert result.text == (
        r"<s>user<|message|><|image|></s><s>assistant<|message|>é<\/s><|audio|>a\\</s>"
    )
    assert result.loss_spans == [(54, 6), (69, 3)]
    assert result.attachments == [
        (18, 0, "image", "cat.png", 4),
        (60, 1, "audio", "purr.wav", 51),
    ]
    assert (result.n_turns, result.attachment_tokens, result.is_whole) == (2, 55, True)

    chat_format = ChatFormat(learnt_roles=("user",), learn_turn_end=True)
    assert format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), chat_format
    ).first().loss_spans == [(27, 4)]


def test_attachment_token_counts_depend_on_size(spark):
    cases = [
        ({"type": "image", "width": 4000, "height": 1000}, 48 * 12),
        ({"type": "image", "width": 2**31 - 1, "height": 1}, 48),
        ({"type": "image", "width": -5}, 48 * 48),
        ({"type": "audio", "duration_ms": 2**31 - 1}, 53_687_092),
        ({"type": "audio"}, 25),
        ({"type": "document", "pages": 3}, 768),
        ({"type": "document", "pages": 0}, 256),
        ({"type": "video"}, 1),
        (make_text_part("x"), None),
    ]
    parts_df = table(spark, [([part for part, _ in cases],)], f"parts {PARTS_TYPE}")
    token_counts = parts_df.select(
        transform("parts", AttachmentTokenCounter().visit)
    ).first()[0]
    assert token_counts == [expected for _, expected in cases]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_parts_round_trip_without_control_token_injection(spark, template):
    rng, rows = Random(41), []
    for row_idx in range(400):
        part_types = rng.choices(
            [*template.placeholders, *["text"] * 8], k=rng.randint(0, 5)
        )
        parts = [
            (
                make_text_part(generate_adversarial_text(rng, template))
                if part_type == "text"
                else {"type": part_type, "uri": f"f{i}"}
            )
            for i, part_type in enumerate(part_types)
        ]
        role = rng.choice(["assistant", generate_adversarial_text(rng, template)])
        rows.append((*divmod(row_idx, 5), role, parts))
    formatted_df = format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), ChatFormat(template)
    )
    results = formatted_df.withColumn("turns", template.parse(col("text"))).collect()
    assert len(results) == 80
    for result in results:
        conv_rows = [row for row in rows if row[0] == result.conv_id]
        expected_turns = [
            (role, [(p["type"], p.get("text")) for p in parts])
            for *_, role, parts in conv_rows
        ]
        expected_attachments = [
            (turn, p["type"], p["uri"])
            for _, turn, _, ps in conv_rows
            for p in ps
            if "uri" in p
        ]
        assert result.turns == expected_turns
        assert [
            (a.turn, a.type, a.uri) for a in result.attachments
        ] == expected_attachments
        for attachment in result.attachments:
            assert result.text.startswith(
                template.placeholders[attachment.type], attachment.start
            )
        assert (
            result.text.count(template.turn_start)
            == result.text.count(template.turn_end)
            == 5
        )
        assert not any(reserved in result.text for reserved in template.reserved)


@pytest.mark.parametrize("segment_turns", [2, 256])
def test_digests_match_source_for_edge_case_rows(spark, no_broadcasts, segment_turns):
    rows = [
        (1, n - 3, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "assistant", "c"), *[(2, 0, "user", "a")] * 2]
    rows += [
        (3, None, "assistant", "last"),
        (3, 9, None, None),
        (3, 2**62, "assistant", "late"),
    ]
    rows += [(None, turn, "assistant", "</s>[INST] ok [/INST]") for turn in range(3)]
    rows += [(4, 0, "assistant", "long \\ <s> text " * 200_000)]
    messages_df = add_conflicting_columns(
        make_text_messages_df(spark, rows)
    ).withColumn("segment", lit("x"))
    formatted_df = format_conversations(
        messages_df, ChatFormat(segment_turns=segment_turns)
    )
    assert collect_sorted(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    ) == compute_source_digests(rows)


@pytest.mark.parametrize(
    ("turn", "text"),
    [("id * id", "id"), ("id % 2", "id"), ("NULL", "id"), ("7", "id DIV 1000")],
)
def test_skewed_conversation_is_split_into_even_segments(spark, settings, turn, text):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id) conv_id",
        f"{turn} turn",
        "'assistant' role",
        f"string({text}) text",
    )
    formatted_df = format_conversations(
        turns_df.withColumn("parts", plain_parts(col("text")))
    )
    assert get_physical_plan(formatted_df).count("Exchange hashpartitioning") == 1
    segments = collect_sorted(
        formatted_df.filter("NOT is_whole").select("conv_id", "segment", "n_turns")
    )
    assert segments == [(0, i, min(256, 3000 - 256 * i)) for i in range(12)]
    digests_df = compute_conversation_digests(formatted_df).drop("formatted_chars")
    assert_no_python_or_cross_join(digests_df)
    assert collect_sorted(digests_df) == compute_source_digests(
        collect_sorted(turns_df)
    )


def test_parts_from_json_parses_typed_parts_or_falls_back_to_plain_text(spark):
    contents = ['[{"type": "text", "text": "see"}, {"type": "image"}]']
    contents += ["[1, 2]", "[]", '{"type": "x"}', None]
    logs_df = table(spark, enumerate(contents), "turn int, content string")
    messages_df = logs_df.withColumns(
        {
            "conv_id": lit("c"),
            "role": lit("u"),
            "parts": parts_from_json(col("content")),
        }
    )
    text = format_conversations(messages_df).first().text
    bodies = ["see<|image|>", *contents[1:-1], ""]
    assert text == "".join(f"<s>u<|message|>{body}</s>" for body in bodies)


def test_null_parts_and_empty_tables(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", [None, make_text_part(None), {"text": "untyped"}]),
    ]
    (result,) = format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert result.text == "<s>user<|message|></s><s>assistant<|message|>untyped</s>"
    assert compute_conversation_digests(
        format_conversations(table(spark, [], MESSAGES_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("turn_end", ["<s>", "!", "a\\b", "##", "s>!", "x<s>y"])
def test_rejects_template_vulnerable_to_control_token_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_stored_conversations_round_trip(spark, small_folder):
    turns_df = read_table(spark, small_folder, "conversations")
    formatted_df = format_conversations(
        turns_df.withColumn("parts", plain_parts(col("text")))
    )
    digests_df = compute_conversation_digests(formatted_df).drop("formatted_chars")
    assert collect_sorted(digests_df) == compute_source_digests(
        collect_sorted(turns_df)
    )
