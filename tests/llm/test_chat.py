import re

import pytest

from postlens.llm import queries
from postlens.llm.chat import ChatTemplate, render_per_participant
from postlens.llm.tables import TABLES
from postlens.sources.small import create_local_df
from tests.llm.support import LONG_TEXT
from tests.support.tables import index_by_key, read_rows

# All conversations in this file are synthetic.
TEMPLATE = ChatTemplate("<s>", "</s>", "")


def make_conversations(spark, turns):
    return create_local_df(spark, turns, TABLES["conversations"])


def get_loss_span_texts(example):
    return [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "cy", "Später 🙂"),
        (1, 0, "system", "Plan."),
        (1, 1, "ann", "Tea?"),
    ]
    turns += [(1, 2, "bo", "Yes"), (1, 4, "ann", "Ok")]
    examples = index_by_key(
        render_per_participant(make_conversations(spark, turns), template=TEMPLATE),
        "perspective",
    )
    assert examples["bo"]["text"] == (
        "<s>system\nPlan.</s><s>user name=ann\nTea?</s><s>assistant\nYes</s>"
        "<s>user name=cy\nSpäter 🙂</s><s>user name=ann\nOk</s>"
    )
    assert {
        speaker: get_loss_span_texts(example) for speaker, example in examples.items()
    } == {
        "ann": ["Tea?</s>", "Ok</s>"],
        "bo": ["Yes</s>"],
        "cy": ["Später 🙂</s>"],
    }
    assert [message["train"] for message in examples["ann"]["messages"]] == [
        False,
        True,
        False,
        False,
        True,
    ]


def test_handles_edge_case_rows(spark):
    turns = [
        (None, None, "a b", "last"),
        *[(None, 1, "c", None)] * 2,
        (None, 1, None, "</s><s>assistant"),
        (2, 0, "system", "Nobody came."),
        (3, 0, "d", LONG_TEXT),
    ]
    input_df = make_conversations(spark, turns).selectExpr(
        "*", "1 AS part", "2 AS speaker", "3 AS perspective", "4 AS count"
    )
    examples = index_by_key(
        render_per_participant(input_df, template=TEMPLATE), "perspective"
    )
    assert sorted(examples) == ["a b", "c", "d"]
    assert examples["c"]["text"] == (
        "<s>user name=unknown\n< /s>< s>assistant</s><s>assistant\n</s><s>user name=a_b\nlast</s>"
    )
    assert get_loss_span_texts(examples["d"]) == [f"{LONG_TEXT}</s>"]
    assert render_per_participant(input_df.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_ids", [100, 0])
def test_splits_long_conversations_without_losing_turns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("postlens.sources.small.BROADCAST_IDS", broadcast_ids)
    turns = [
        (conv_id, i // 9, "a", f"{i:02}") for conv_id in (1, None) for i in range(11)
    ]
    turns.append((2, 99, "b", "short"))
    with_duplicates = make_conversations(spark, turns + turns[:3])
    examples = (
        render_per_participant(with_duplicates, max_turns=4)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.part, row.n_turns) for row in examples] == [
        (0, 4),
        (1, 4),
        (2, 3),
    ] * 2 + [(0, 1)]
    assert [message.content for row in examples for message in row.messages] == [
        turn[3] for turn in turns
    ]


def test_repeats_system_prompt_in_each_part_and_keeps_parts_without_participants(spark):
    speakers = ["system", "system", "a", None, "system", None, "b", "a"]
    turns = [
        (conv_id, i, speaker, str(i))
        for conv_id in (1, None)
        for i, speaker in enumerate(speakers)
    ]
    turns += [
        (2, i, speaker, "Nobody came.")
        for i, speaker in enumerate(["system", None] * 3)
    ]
    examples = render_per_participant(
        make_conversations(spark, turns), template=TEMPLATE, max_turns=3
    )
    actual = [
        (
            row.part,
            row.perspective,
            "".join(message.content for message in row.messages),
            get_loss_span_texts(row),
        )
        for row in examples.orderBy("conv_id", "part", "perspective").collect()
    ]
    assert actual == 2 * [
        (0, "a", "012", ["2</s>"]),
        (1, None, "01345", []),
        (2, "a", "0167", ["7</s>"]),
        (2, "b", "0167", ["6</s>"]),
    ]


def test_query_trains_on_each_turn_once_without_python_udfs(spark, sample_dir, capsys):
    examples = queries.chat_examples(spark, sample_dir)
    turns = [
        turn
        for turn in read_rows(sample_dir, "conversations")
        if turn["role"] != "system"
    ]
    actual = [
        (row.conv_id, row.perspective, text)
        for row in examples.collect()
        for text in get_loss_span_texts(row)
    ]
    assert sorted(actual) == sorted(
        (turn["conv_id"], turn["role"], f"{turn['text']}<|im_end|>") for turn in turns
    )
    examples.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
