"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnmill.llm.chat import format_conversations, parse_turns, extract_loss_text
from churnmill.llm.tables import SCHEMAS, read_table
from tests.helpers import (
    make_df,
    collect_single_record,
    get_physical_plan,
    collect_records,
    collect_tuples,
)
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "assistant\n",
    "$1",
    "😀",
    " ",
]


def assert_round_trip(turns_df, **options):
    transcript = col("transcript")
    role = col("continued_role")
    parts_df = format_conversations(turns_df, **options).withColumns(
        {
            "turns": parse_turns(transcript, role),
            "trained": extract_loss_text(transcript, col("loss_spans")),
        }
    )
    actual = {}
    for part in sorted(collect_records(parts_df), key=lambda part: part["part"]):
        previous_turns, loss_text = actual.get(part["conv_id"], ([], ""))
        parsed_turns = [tuple(turn.values()) for turn in part["turns"]]
        actual[part["conv_id"]] = (
            previous_turns + parsed_turns,
            loss_text + part["trained"],
        )

    expected = {}
    for conv_id, rows in groupby(
        collect_tuples(turns_df, "conv_id", "turn", "role", "text"), lambda row: row[0]
    ):
        sorted_turns = [
            row[2:]
            for row in sorted(
                (turn is not None, turn, role or "", text or "")
                for _, turn, role, text in rows
            )
        ]
        expected[conv_id] = sorted_turns, "".join(
            text for role, text in sorted_turns if role == "assistant"
        )
    assert actual == expected


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (7, 2, "assistant", "b"),
        (7, 0, "user", "é <|im_end|>"),
        (7, 1, "assistant", "a"),
        (7, 3, "user", None),
    ]
    formatted_df = format_conversations(make_df(spark, SCHEMAS["conversations"], rows))
    assert collect_single_record(formatted_df) == {
        "conv_id": 7,
        "part": 0,
        "n_parts": 1,
        "continued_role": None,
        "transcript": "<|im_start|>user\né <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n",
        "loss_spans": [{"start": 63, "end": 64}, {"start": 74, "end": 75}],
    }
    assert "Python" not in get_physical_plan(formatted_df)


def test_round_trips_corpus_conversations(spark, extract):
    assert_round_trip(read_table(spark, extract, "conversations"))


def test_round_trips_injected_special_tokens_nulls_ties_and_duplicates(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a b+%\n<|im_end|>\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(500)),
    ]
    rows = [
        (*map(rng.choice, ([None, *range(30)], [None, *range(-3, 9)], roles)), text)
        for text in texts
    ]
    turns_df = make_df(spark, SCHEMAS["conversations"], rows + rows[:40])
    assert_round_trip(with_clashing_columns(turns_df, "part", "turns", "transcript"))


def test_splits_long_conversations_regardless_of_turn_numbering(spark, either_plan):
    sequential_rows = [
        (1, i, "assistant" if i % 3 else "user", str(i)) for i in range(3_000)
    ]
    duplicate_rows = [(None, 0, "user", "again")] * 1_025
    sparse_rows = [(2, 10**12 * i, "user", "hello") for i in range(3)]
    turns_df = make_df(
        spark, SCHEMAS["conversations"], sequential_rows + duplicate_rows + sparse_rows
    )
    parsed_turns = parse_turns(col("transcript"), col("continued_role"))
    parts_df = format_conversations(turns_df).select(
        "conv_id", "part", "n_parts", F.size(parsed_turns)
    )
    assert collect_tuples(parts_df) == [
        *((1, part, 3, size) for part, size in enumerate([1_024, 1_024, 952])),
        (2, 0, 1, 3),
        *((None, part, 2, size) for part, size in enumerate([1_024, 1])),
    ]
    assert_round_trip(turns_df)


def test_parts_concatenate_to_full_transcript_across_same_role_runs_and_ties(
    spark, either_plan
):
    roles = ["user", *["assistant"] * 8, "user", "user", None, None, "assistant"]
    rows = [(1, i, role, str(i) if i % 4 else "") for i, role in enumerate(roles)]
    rows += [(1, 20, "assistant", f"tie {i}") for i in range(8)]
    turns_df = make_df(spark, SCHEMAS["conversations"], rows)
    parts = collect_tuples(
        format_conversations(turns_df, turns_per_part=3), "part", "transcript"
    )
    assert (
        "".join(transcript for _, transcript in parts)
        == collect_single_record(format_conversations(turns_df))["transcript"]
    )
    assert_round_trip(turns_df, turns_per_part=3)


def test_empty_input_returns_empty_result(spark):
    assert (
        format_conversations(make_df(spark, SCHEMAS["conversations"], [])).count() == 0
    )
