import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from ringledger.llm import chat
from tests.llm.samples import get_physical_plan, generate_text, table

# All conversations in these tests are synthetic.
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def count_words(text):
    return regexp_count(text, lit(r"\S+"))


def collect_windows_by_conversation(turns_df, token_budget, history_budget):
    windows_df = chat.format_windows(
        turns_df, token_budget, history_budget, count_words
    )
    by_conversation = defaultdict(list)
    for window in windows_df.withColumns(
        {"new": chat.new_turns(), "loss": chat.loss_text()}
    ).collect():
        by_conversation[window.conv_id].append(window)
    return {
        conv_id: sorted(windows, key=lambda window: window.first_token)
        for conv_id, windows in by_conversation.items()
    }


def test_windows_retain_system_turn_and_mask_repeated_targets(spark):
    turns = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    first, second = collect_windows_by_conversation(
        table(spark, [(7, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA),
        24,
        12,
    )[7]
    assert first.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns[:4]
    )
    assert second.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n"
        for role, text in turns[:1] + turns[2:]
    )
    assert [second.text[start:end] for start, end in second.loss_spans] == ["a2"]
    assert [
        (w.loss, w.repeated_turns, w.n_tokens, w.first_token) for w in (first, second)
    ] == [("a1", 0, 24, 0), ("a2", 3, 24, 24)]


def test_long_conversations_respect_token_budget_and_include_each_response_in_loss_once(
    spark,
):
    rng, conversations = random.Random(0), {}
    for conv_id, num_turns in enumerate([1500, 1, 2, 9, 40, 300]):
        conversations[conv_id] = [
            (
                rng.choice(["user", "assistant"]),
                generate_text(i, rng.choice([0, 3, 8, 20, 70])),
            )
            for i in range(num_turns)
        ]
        conversations[conv_id][:0] = [("system", "be brief")] * (conv_id % 2 == 0)
    input_rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    by_conversation = collect_windows_by_conversation(
        table(spark, rng.sample(input_rows, len(input_rows)), TURNS_SCHEMA), 60, 25
    )
    for conv_id, turns in conversations.items():
        assert [
            tuple(turn) for window in by_conversation[conv_id] for turn in window.new
        ] == turns
        assert "".join(window.loss for window in by_conversation[conv_id]) == "".join(
            text for role, text in turns if role == "assistant"
        )
        turn_offset = 0
        system_turns = turns[:1] * (conv_id % 2 == 0)
        for window in by_conversation[conv_id]:
            window_turns = re.findall(
                r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", window.text
            )
            history_turns = window_turns[len(system_turns) : window.repeated_turns]
            assert (
                window_turns[: len(system_turns)] == system_turns
                and history_turns
                == turns[turn_offset - len(history_turns) : turn_offset]
            )
            assert (
                sum(
                    len(text.split()) + chat.TEMPLATE_TOKENS
                    for _, text in history_turns
                )
                <= 25
            )
            assert window.n_tokens == sum(
                len(text.split()) + chat.TEMPLATE_TOKENS for _, text in window_turns
            )
            assert window.n_tokens <= 60 or (
                window.over_budget and len(window_turns) == len(system_turns) + 1
            )
            turn_offset += len(window.new)
    assert max(window.repeated_turns for window in by_conversation[0]) > 2


def test_special_tokens_and_edge_case_rows_round_trip(spark):
    edge_case_texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|im_end|>",
        "<\\\\|",
        "ends in <",
        "|\\ $1 \U0001f600\n\n",
        generate_text(0, 100_000),
    ]
    input_rows = [
        (1, i, "assistant", text) for i, text in enumerate(edge_case_texts)
    ] + [
        *[
            (2, None, "user", "last"),
            (2, 0, None, None),
            (2, 1, "a b\n<|im_end|>", "x"),
            (2, 2, "user", "b"),
        ],
        *[
            (2, 2, "user", "a"),
            (2, 2, "user", "a"),
            (None, 0, "system", "s"),
            (None, 0, "system", "s"),
        ],
    ]
    conflicting_columns = dict.fromkeys(("tokens", "section", "before"), lit("mine"))
    by_conversation = collect_windows_by_conversation(
        table(spark, input_rows, TURNS_SCHEMA).withColumns(conflicting_columns), 40, 10
    )
    assert {
        conv_id: [tuple(turn) for window in windows for turn in window.new]
        for conv_id, windows in by_conversation.items()
    } == {
        1: [("assistant", text) for text in edge_case_texts],
        2: [
            ("", ""),
            ("a b\n<|im_end|>", "x"),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("system", "s")] * 2,
    }
    assert "".join(window.loss for window in by_conversation[1]) == "".join(
        edge_case_texts
    )


def test_splitting_skewed_conversations_produces_same_windows(spark, request):
    input_rows = [
        (1, 0, "system", "be brief"),
        (None, -1, "system", "no id"),
        (3, 0, "user", "alone"),
    ]
    input_rows += [
        (1, i, ("assistant", "user")[i % 2], generate_text(i, i % 30))
        for i in range(1, 600)
    ]
    input_rows += [
        (None, i % 3 or None, "assistant", f"{'alike ' * 12}{i % 40}")
        for i in range(300)
    ]
    input_rows += [(2, 5, "assistant", "again")] * 400
    single_task_windows = collect_windows_by_conversation(
        table(spark, input_rows, TURNS_SCHEMA), 60, 25
    )
    request.getfixturevalue("large_data_plans")
    assert "Union" in get_physical_plan(
        chat.format_windows(table(spark, input_rows, TURNS_SCHEMA))
    )
    assert (
        collect_windows_by_conversation(
            table(spark, input_rows[::-1], TURNS_SCHEMA), 60, 25
        )
        == single_task_windows
    )
    assert sum(
        len(window.new)
        for windows in single_task_windows.values()
        for window in windows
    ) == len(input_rows)


def test_aggregating_windows_by_conversation_uses_single_shuffle(spark, small_dataset):
    windows_df = chat.format_windows(
        spark.read.parquet(f"{small_dataset}/conversations.parquet")
    )
    assert (
        get_physical_plan(windows_df.groupBy("conv_id").agg(F.sum("n_tokens"))).count(
            "Exchange"
        )
        == 1
    )


def test_format_windows_handles_empty_input_avoids_python_udfs_and_validates_budget(
    spark,
):
    windows_df = chat.format_windows(table(spark, [], TURNS_SCHEMA))
    assert windows_df.collect() == []
    assert "Python" not in get_physical_plan(
        chat.format_windows(table(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA))
    )
    with pytest.raises(ValueError):
        chat.format_windows(table(spark, [], TURNS_SCHEMA), budget=10, history=10)
