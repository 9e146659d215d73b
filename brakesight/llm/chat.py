"""Format conversations as training transcripts with a loss mask, using only built-in Spark expressions.

Consecutive messages with the same role are merged into a single turn. For example::

    <turn>user<says>Hello<also>Are you there?</turn>
    <turn>assistant<says>Yes, 1 &lt; 2.</turn>

Every delimiter starts with '<', and '<' and '&' are escaped in roles and message text. Message content therefore
cannot inject a turn, and transcripts can be parsed back into messages losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from brakesight.llm.documents import semi_join, text_or_empty, anti_join
from brakesight.operators.ordering import with_distributed_row_number
from brakesight.sources.workspace import materialise

TURN_START = "<turn>"
ROLE_END = "<says>"
TEXT_SEPARATOR = "<also>"
TURN_END = "</turn>\n"

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


def escape(text: Column) -> Column:
    """Escape '&' and '<' so that the text cannot be mistaken for a delimiter."""
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of :func:`escape`."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def format_conversations(
    rows: DataFrame, trained_role: str = "assistant", part_rows: int = 1000
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``part``, ``transcript``, ``loss``.

    ``loss`` lists the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` message.
    Conversations longer than ``part_rows`` rows continue in parts 1, 2 and so on, which bounds the number of rows a
    task collects per group.

    Null roles and texts are treated as empty strings. Rows with a null turn sort last, ties are broken by role and
    text, and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Empty input gives empty output,
    and other columns are ignored.
    """
    turns_df = rows.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    grouped_df = (
        _assign_parts(turns_df, part_rows)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten(
        transform(
            _merge_consecutive_turns(col("turns")),
            lambda turn: _build_segments(turn, trained_role),
        )
    )
    return grouped_df.select("conv_id", "part", segments.alias("segments")).select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("transcript"),
        _loss_mask_spans(col("segments")).alias("loss"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript back into the ``role`` and ``text`` of each original message."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(
            substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        )
        texts = split(substring_index(turn, ROLE_END, -1), TEXT_SEPARATOR)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(transform(array_remove(split(transcript, TURN_END), ""), parse_turn))


def extract_trained_texts(transcript: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a transcript's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(transcript, span["start"] + 1, span["length"])),
    )


def _assign_parts(df: DataFrame, part_rows: int) -> DataFrame:
    """Add the ``part`` column. Row numbers are computed only for conversations longer than ``part_rows``."""
    oversized_df = materialise(
        df.groupBy("conv_id").count().filter(col("count") > part_rows)
    )
    numbered_df = with_distributed_row_number(
        semi_join(df, oversized_df, ["conv_id"]), ["conv_id"], _TURN_ORDER
    )
    split_df = numbered_df.selectExpr(
        *df.columns, f"int((position - 1) div {part_rows}) AS part"
    )
    return (
        anti_join(df, oversized_df, ["conv_id"])
        .withColumn("part", lit(0))
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive messages with the same role into one struct of ``role`` and escaped ``texts``."""

    def merge_turn(acc: Column, turn: Column) -> Column:
        last_turn = try_element_at(acc, lit(-1))
        is_same_role = last_turn["role"] == turn["role"]
        text = array(escape(turn["text"]))
        previous_turns = when(is_same_role, F.slice(acc, 1, size(acc) - 1)).otherwise(
            acc
        )
        texts = when(is_same_role, concat(last_turn["texts"], text)).otherwise(text)
        return concat(
            previous_turns,
            array(struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _build_segments(turn: Column, trained_role: str) -> Column:
    """Expand a merged turn into ordered delimiter and message segments, each with ``text`` and ``is_trained``."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    header = concat(lit(TURN_START), escape(turn["role"]), lit(ROLE_END))
    delimited_texts = transform(
        turn["texts"],
        lambda text, i: array(
            make_segment(when(i == 0, header).otherwise(TEXT_SEPARATOR)),
            make_segment(text, turn["role"] == trained_role),
        ),
    )
    return concat(flatten(delimited_texts), array(make_segment(lit(TURN_END))))


def _loss_mask_spans(segments: Column) -> Column:
    def make_state(pos: Column, spans: Column) -> Column:
        return struct(pos.alias("at"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        pos = acc["at"]
        spans = acc["spans"]
        length = F.length(segment["text"])
        span = struct(pos.alias("start"), length.alias("length"))
        return make_state(
            pos + length,
            when(segment["is_trained"], concat(spans, array(span))).otherwise(spans),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        segments,
        make_state(lit(0), empty_spans),
        update_state,
        lambda acc: acc["spans"],
    )
