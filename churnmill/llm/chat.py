"""Format chat turns as training transcripts with a loss mask, using only native Spark expressions.

A transcript is a sequence of messages, ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role
are merged into one message, delimited by ``<|im_sep|>``, so the original turns can be recovered losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from churnmill.functions.stats import integer_divide
from churnmill.llm.expressions import let, running_totals
from churnmill.llm.tables import broadcast_if_small, store
from churnmill.operators import cumulative

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1_024

MESSAGES_DDL = "array<struct<role: string, texts: array<string>>>"
# The roles of the turns immediately before and after a part.
ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build transcripts from rows with `conv_id`, `turn`, `role` and `text`.

    The output columns are `conv_id`, `part`, `n_parts`, `continued_role`, `transcript` and `loss_spans`, which holds
    the (`start`, `end`) code point offsets in the transcript of each text from `trained_role`.

    A typical conversation produces one row. To bound task memory, longer ones are split into parts of `turns_per_part`
    turns; concatenating the parts in order reproduces the full transcript exactly. If a part starts mid-message,
    `continued_role` is that message's role; otherwise it is null.

    Turns are sorted by turn number, nulls first, with ties broken by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    turn = struct(
        "turn",
        _null_to_empty("role").alias("role"),
        _null_to_empty("text").alias("text"),
    )
    parts_df = _with_parts(turns.select("conv_id", turn.alias("turn")), turns_per_part)
    grouped_df = parts_df.groupBy("conv_id", "part", "n_parts").agg(
        sort_array(collect_list("turn")).alias("turns"),
        *(F.max(name).alias(name) for name in ADJACENT_ROLE_COLUMNS),
    )
    continued_role = when(
        col("role_before") == col("turns")[0]["role"], col("role_before")
    )
    ends_mid_message = col("role_after").eqNullSafe(element_at("turns", -1)["role"])
    messages_df = grouped_df.withColumns(
        {
            "messages": _merge_adjacent(col("turns")),
            "continued_role": continued_role,
            "ends_open": ends_mid_message,
        }
    )
    segments = _pieces(
        col("messages"), trained_role, isnotnull("continued_role"), col("ends_open")
    )
    return messages_df.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        "n_parts",
        "continued_role",
        array_join("pieces.text", "").alias("transcript"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|``, including those that already look escaped. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(transcript: Column, continued_role: Column | None = None) -> Column:
    """Parse a transcript into its original (`role`, `text`) turns. Pass `continued_role` to parse a single part."""

    def parse_message(message: Column) -> Column:
        role = url_decode(substr(message[0], lit(len(START) + 1)))
        texts = split(message[1], re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    if continued_role is not None:
        transcript = concat_ws("", _format_role_header(continued_role), transcript)
    messages = array_remove(
        split(transcript, rf"{re.escape(END)}|{re.escape(SEPARATOR)}\z"), ""
    )
    return flatten(
        transform(messages, lambda message: let(split(message, "\n", 2), parse_message))
    )


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda s: substring(transcript, s["start"] + 1, s["end"] - s["start"]),
    )
    return array_join(transform(texts, unescape), "")


def _null_to_empty(name: str) -> Column:
    return coalesce(name, lit(""))


def _format_role_header(role: Column) -> Column:
    """Build a message header. URL encoding escapes markers and newlines but leaves ordinary roles unchanged."""
    return concat(lit(START), url_encode(role), lit("\n"))


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part`, `n_parts` and `ADJACENT_ROLE_COLUMNS`. Only turns in long conversations are ranked, by range."""
    join_key = xxhash64("conv_id")
    defaults = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    defaults |= dict.fromkeys(ADJACENT_ROLE_COLUMNS, lit(None).cast("string"))
    long_convs_df = store(
        turns.groupBy(join_key.alias("key"))
        .count()
        .filter(col("count") > turns_per_part)
        .select("key")
    )
    if long_convs_df.isEmpty():
        return turns.withColumns(defaults)
    long_convs_df = broadcast_if_small(long_convs_df)
    join_condition = join_key == col("key")
    sort_key = struct("turn", monotonically_increasing_id()).alias("order")
    long_conv_turns_df = turns.join(long_convs_df, join_condition, "left_semi").select(
        "conv_id", sort_key, lit(1).alias("turns")
    )
    turn = col("order.turn")
    rank = col("turns_before")
    total = col("turns_total")

    # A turn at a part boundary emits an extra row with a null `turn` to pass its role to the adjacent part.
    starts_part = (rank % turns_per_part == 0) & (rank > 0)
    ends_part = ((rank + 1) % turns_per_part == 0) & (rank + 1 < total)
    offsets = array_compact(array(lit(0), when(starts_part, -1), when(ends_part, 1)))
    offset = col("step")
    ranked_df = cumulative.running_totals(
        long_conv_turns_df, ["conv_id"], "order", ["turns"]
    )
    parts_df = ranked_df.withColumn("step", explode(offsets)).select(
        "conv_id",
        when(offset == 0, turn).alias("turn"),
        (integer_divide(rank, turns_per_part) + offset).alias("part"),
        ceil(total / turns_per_part).alias("n_parts"),
        when(offset == 1, turn["role"]).alias("role_before"),
        when(offset == -1, turn["role"]).alias("role_after"),
    )
    return (
        turns.join(long_convs_df, join_condition, "left_anti")
        .withColumns(defaults)
        .unionByName(parts_df)
    )


def _merge_adjacent(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        is_same_role = last["role"].eqNullSafe(turn["role"])
        texts = when(is_same_role, array_append(last["texts"], turn["text"])).otherwise(
            array(turn["text"])
        )
        previous_messages = F.slice(
            messages, 1, size(messages) - is_same_role.cast("int")
        )
        return array_append(
            previous_messages, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(turns, array().cast(MESSAGES_DDL), append_turn)


def _pieces(
    messages: Column,
    trained_role: str,
    starts_mid_message: Column,
    ends_mid_message: Column,
) -> Column:
    """Render a part's markers and escaped texts as an ordered array of (`text`, `trained`) segments."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        continues_in_next_part = ends_mid_message & (
            message_index + 1 == size(messages)
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            marker = when(
                (turn_index + 1 < size(message["texts"])) | continues_in_next_part,
                SEPARATOR,
            ).otherwise(END)
            return array(
                make_segment(escape(text), message["role"] == trained_role),
                make_segment(marker),
            )

        header = when(starts_mid_message & (message_index == 0), "").otherwise(
            _format_role_header(message["role"])
        )
        return concat(
            array(make_segment(header)),
            flatten(transform(message["texts"], render_turn)),
        )

    return flatten(transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def make_span(segment: Column, end: Column) -> Column:
        return when(
            segment["trained"],
            struct((end - length(segment["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = running_totals(
        transform(segments, lambda segment: length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, make_span))
