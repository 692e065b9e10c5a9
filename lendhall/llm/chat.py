"""Format conversations for training as a single text with a loss mask and attachment references.

Visitors flatten each message's parts into fragments: delimiters, escaped text and placeholders.
A running sum of fragment lengths then gives the offsets of the loss spans and attachments. Only
built-in Spark functions are used, and the messages are shuffled once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from lendhall.llm.chat_template import ChatTemplate
from lendhall.llm.content_parts import AttachmentTokenCounter, make_part
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate
from lendhall.plans.scratch import materialize

# Overhead in bytes that each message and each part adds to a segment's size, on top of its text.
_FIXED_WEIGHT = 128


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages with one text part."""
    parts = array(make_part("text", text=col("text")))
    return turns.select("conv_id", "turn", "role", parts.alias("parts"))


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    token_counter: AttachmentTokenCounter = AttachmentTokenCounter(),
    trained_roles: Collection[str] = ("assistant",),
    train_turn_end: bool = False,
    segment_bytes: int = 2**20,
) -> DataFrame:
    """Format each conversation's messages in ``turn`` order.

    Reads ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``content_parts.make_part``
    structs, and ignores other columns. A null role, text, part or parts array is treated as empty.
    Null turns sort last, ties are broken by role and then content, and duplicate rows are kept as
    separate turns. Rows with a null id form one conversation. Texts are never truncated. Empty
    input produces an empty result.

    Args:
        trained_roles: Roles whose text is included in the loss mask. Placeholders never are.
        train_turn_end: Whether the loss mask also includes those roles' end-of-turn delimiter.
        segment_bytes: Longer conversations are split at turn boundaries into rows of about this
            size, which bounds task memory. Concatenating the rows in order gives the full text.

    Returns:
        ``conv_id``; ``segment``, the sort key within a conversation; ``is_whole``, whether the
        conversation fits in one segment; ``text``; ``loss_spans``, each a zero-based ``start`` and
        a ``length`` in code points; ``attachments``, each with its placeholder's ``start``,
        ``type``, ``uri`` and expanded ``tokens`` count; and their total, ``attachment_tokens``.
    """
    normalized = messages.select(
        struct("conv_id").alias("chat"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("parts", array()).alias("parts"),
    )
    segment_keys = ["chat", "segment", "is_whole"]
    turn_number = row_number().over(
        Window.partitionBy(segment_keys).orderBy(_turn_order())
    )
    turns = _assign_segments(normalized, segment_bytes).withColumn("place", turn_number)
    is_trained = col("role").isin(*trained_roles)
    fragments = _explode_fragments(
        turns, template, token_counter, is_trained, is_trained & lit(train_turn_end)
    )

    length = F.length("text")
    running_window = Window.partitionBy(segment_keys).orderBy("place", "index")
    with_offsets = fragments.withColumn(
        "start", F.sum(length).over(running_window) - length
    )
    span = when(
        col("is_trained") & (length > 0), struct("start", length.alias("length"))
    )
    attachment = when(isnotnull("tokens"), struct("start", "type", "uri", "tokens"))
    formatted = with_offsets.groupBy(segment_keys).agg(
        array_join(_collect_sorted(struct("start", "text"))["text"], "").alias("text"),
        _collect_sorted(span).alias("loss_spans"),
        _collect_sorted(attachment).alias("attachments"),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )
    return formatted.select("chat.conv_id", *formatted.columns[1:])


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations into counts and digests for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text in the loss mask. Both are unescaped first. Per-segment SHA-256
    digests cannot be combined, so multi-segment conversations are reassembled before hashing.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("text", (span["start"] + 1).cast("int"), span["length"])
        )

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = formatted.withColumn("turns", template.read_turns(col("text"))).select(
        *("conv_id", "segment", "is_whole"),
        size("turns").alias("n_turns"),
        F.length("text").alias("formatted_chars"),
        array_join(lines, "").alias("turns"),
        array_join(transform("loss_spans", extract_span_text), "").alias("loss"),
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    text_aggs = (
        array_join(_collect_sorted(struct("segment", name))[name], "").alias(name)
        for name in ("turns", "loss")
    )
    reassembled = (
        parsed.filter("NOT is_whole").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    )
    return reassembled.union(
        parsed.filter("is_whole").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "parts"]


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))


def _assign_segments(messages: DataFrame, segment_bytes: int) -> DataFrame:
    """Add ``segment``: the total size of the preceding turns, floor-divided by ``segment_bytes``.

    This is always zero for a conversation that fits in one segment, so only oversized ones are sorted.
    """

    def add_part_size(acc: Column, part: Column) -> Column:
        return (
            acc + _FIXED_WEIGHT + octet_length(concat_ws("", part["text"], part["uri"]))
        )

    message_size = aggregate(
        "parts", octet_length("role").cast("bigint") + _FIXED_WEIGHT, add_part_size
    )
    chat_sizes = messages.groupBy("chat").agg(F.sum(message_size).alias("weight"))
    oversized_chats = materialize(
        chat_sizes.filter(col("weight") > segment_bytes).select("chat")
    )
    single_segment_columns = {"segment": lit(0).cast("bigint"), "is_whole": lit(True)}
    if oversized_chats.isEmpty():
        return messages.withColumns(single_segment_columns)
    small, oversized = (
        lookup_join(messages, oversized_chats, "chat", how)
        for how in ("left_anti", "left_semi")
    )
    with_running_size = with_running_aggregate(
        oversized, "segment", F.sum, message_size, ["chat"], _turn_order()
    )
    segment = call_function("div", col("segment") - message_size, lit(segment_bytes))
    segmented = with_running_size.withColumns(
        {"segment": segment, "is_whole": lit(False)}
    )
    return small.withColumns(single_segment_columns).unionByName(segmented)


def _explode_fragments(
    turns: DataFrame,
    template: ChatTemplate,
    token_counter: AttachmentTokenCounter,
    is_trained: Column,
    is_end_trained: Column,
) -> DataFrame:
    """Explode each turn into one row per formatted fragment, with its ``index`` within the turn."""

    def render_part(part: Column) -> Column:
        rendered = template.visit(part).withField("uri", part["uri"])
        return rendered.withField("tokens", token_counter.visit(part)).withField(
            "is_trained", lit(False)
        )

    def make_text_fragment(text: Column, in_loss_mask: Column) -> Column:
        fields = {
            "type": lit("text"),
            "text": text,
            "uri": lit(None),
            "tokens": lit(None),
        }
        aliased = (
            value.alias(name)
            for name, value in {**fields, "is_trained": in_loss_mask}.items()
        )
        return array(struct(*aliased))

    def build_fragments_up_to(stop: Column, stop_index: Column) -> Column:
        """Return the text since the previous stop, followed by the attachment at ``stop``, if any."""
        start = coalesce(get("stops", stop_index - 1), lit(0)) + 1
        # Concatenate adjacent text parts before escaping, since a control string could span them.
        joined_text = array_join(F.slice("parts", start, stop - start)["text"], "")
        return concat(
            make_text_fragment(template.escape(joined_text), is_trained),
            F.slice("parts", stop, 1),
        )

    attachment_positions = transform(
        "parts", lambda part, index: when(part["type"] != "text", index + 1)
    )
    stops = array_append(array_compact(attachment_positions), size("parts") + 1)
    role = template.escape(col("role"))
    fragments = concat(
        make_text_fragment(
            concat(lit(template.turn_start), role, lit(template.role_end)), lit(False)
        ),
        flatten(transform("stops", build_fragments_up_to)),
        make_text_fragment(lit(template.turn_end), is_end_trained),
    )
    passthrough_columns = turns.drop("role", "parts").columns
    return (
        turns.withColumn("parts", transform("parts", render_part))
        .withColumn("stops", stops)
        .select(*passthrough_columns, posexplode(fragments).alias("index", "fragment"))
        .select(*passthrough_columns, "index", "fragment.*")
    )
