"""Tests for chat formatting. All conversations and URIs are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lendhall.llm import jobs
from lendhall.llm.chat import audit_chats, format_chats, turns_to_messages
from lendhall.llm.chat_template import ChatTemplate
from lendhall.llm.content_parts import PART_FIELDS
from lendhall.llm.corpus import SCHEMAS
from lendhall.llm.statements import CHAT_AUDIT_SQL
from tests.llm.support import make_prose, query_duckdb, with_clashing_columns
from tests.support import assert_same_rows, executed_plan, sample_data_path, table

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
MESSAGES_SCHEMA = (
    f"conv_id bigint, turn int, role string, parts array<struct<{PART_SCHEMA}>>"
)
HEADER_TEMPLATE = ChatTemplate("<|head|>", "<|/head|>\n\n", "<|end$|>", "<|.|>")


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


def reference_audit(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    turns_by_conv, audits = defaultdict(list), []
    for conv_id, turn, role, content in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", content or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(
            f"{role}\n{content}\n" for *_, role, content in sorted(turns)
        )
        loss_text = "".join(
            content for *_, role, content in sorted(turns) if role == "assistant"
        )
        audits.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return audits


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        *(text("😀 </tu"), None, text(None), {"text": "rn><image>"}),
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        text("See"),
        {"type": "document", "uri": "d.pdf", "pages": 3},
        {"type": "image", "width": 2**31 - 1, "height": 0},
        {"type": "audio", "seconds": float("nan")},
        text(r"\n"),
    ]
    rows = [
        (1, 2, "assistant", None),
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
    ]
    messages_df = with_clashing_columns(table(spark, MESSAGES_SCHEMA, rows))
    [chat] = format_chats(messages_df).collect()
    assert chat.text == (
        "<turn>user<content><image>😀 <\\/turn><\\image><audio><document></turn>\n"
        "<turn>assistant<content>See<document><image><audio>\\n</turn>\n"
        "<turn>assistant<content></turn>\n"
    )
    assert [attachment[1:] for attachment in chat.attachments] == [
        *(("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.mp4", 256)),
        *(("document", "d.pdf", 768), ("image", None, 64), ("audio", None, 750)),
    ]
    assert all(
        chat.text.startswith(f"<{attachment.type}>", attachment.start)
        for attachment in chat.attachments
    )
    assert chat.attachment_tokens == 1867
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "See",
        r"\n",
    ]

    [chat] = format_chats(
        messages_df, trained_roles=["user"], train_turn_end=True
    ).collect()
    loss_texts = [
        chat.text[start : start + length] for start, length in chat.loss_spans
    ]
    assert loss_texts == ["😀 <\\/turn><\\image>", "</turn>\n"]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, many_partitions, template):
    rng = random.Random(0)
    fragments = [
        *"<\\\n$é😀",
        *(c[skip:] for c in template.control_strings for skip in (0, 1)),
    ]

    def random_text() -> str | None:
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=8))] * 4])

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", random_text()])

    conv_ids = [None, *range(30), *[7] * 20]
    turn_numbers = [None, *range(9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), random_role(), random_text())
        for _ in range(500)
    ]
    rows += [*rows[:9], (99, 0, "assistant", make_prose(1, 100_000))]
    messages_df = turns_to_messages(
        with_clashing_columns(table(spark, SCHEMAS["conversations"], rows))
    )
    formatted_df = format_chats(messages_df, template, segment_bytes=5000)
    audit_df = audit_chats(formatted_df, template).drop("formatted_chars")
    assert_same_rows(audit_df, reference_audit(rows))

    segments = formatted_df.where("conv_id = 7").collect()
    turn_counts = [segment.text.count(template.turn_start) for segment in segments]
    assert len(turn_counts) > 10 and max(turn_counts) <= 20


@pytest.mark.parametrize("mark", ["### User:", "<a<", "<a\\", "<", "<image"])
def test_rejects_control_strings_vulnerable_to_injection(mark):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=mark)


def test_empty_input_returns_no_conversations(spark):
    assert audit_chats(format_chats(table(spark, MESSAGES_SCHEMA, []))).isEmpty()


def test_job_matches_reference_sql_with_one_shuffle_and_no_python_udfs(spark, tmp_path):
    data_dir = sample_data_path("sf0.01")
    audit_df = jobs.formatted_chats(spark, data_dir, str(tmp_path / "chats"))
    assert_same_rows(audit_df, query_duckdb(data_dir, CHAT_AUDIT_SQL))
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    plan = executed_plan(format_chats(turns_to_messages(turns_df)))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
