"""Build per-participant chat training examples from multi-party conversations, using only built-in expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import (
    compute_once,
    join_null_safe,
    join_salted,
    with_rank,
    with_group_aggregates,
)
from postlens.sources import small
from postlens.sources.scratch import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, `` name=...`` (users only), newline, content and ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def defused(self, text: Column) -> Column:
        """Escape the markers in ``text`` by inserting a space, so speakers cannot inject message boundaries."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Return the header that precedes the content of ``message``."""
        return F.concat(
            F.lit(self.opening),
            F.concat_ws(" name=", message["role"], message["name"]),
            F.lit("\n"),
        )

    def render(self, messages: Column) -> Column:
        """Render ``messages`` as a single string."""
        suffix = F.lit(self.closing + self.separator)
        return F.array_join(
            F.transform(
                messages, lambda msg: F.concat(self.header(msg), msg["content"], suffix)
            ),
            "",
        )

    def loss_spans(self, messages: Column) -> Column:
        """Return the 0-based [start, end) character span of each ``train`` message's content and closing marker."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + F.length(self.header(message))
            end = start + F.length(message["content"]) + len(self.closing)
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(message["train"], appended).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        acc_schema = (
            "struct<length: long, spans: array<struct<start: long, end: long>>>"
        )
        return F.aggregate(
            messages, F.struct(F.lit(0), F.array()).cast(acc_schema), accumulate_spans
        )["spans"]


def _split_conversations(
    turns: DataFrame, max_turns: int, system_speakers: Sequence[str]
) -> DataFrame:
    """Add ``part``, the index of each chunk of ``max_turns`` turns, or null if the conversation is not split.

    Only conversations over the limit are sorted. Their leading system turns are copied into every later part.
    Oversized conversations with no participant are dropped.
    """
    null_part = F.lit(None).cast("long")
    turn_counts = turns.groupBy("conv_id").count()
    oversized_ids = materialize(
        turn_counts.filter(F.col("count") > max_turns).select("conv_id")
    )
    n_oversized = oversized_ids.count()
    if not n_oversized:
        return turns.withColumn("part", null_part)

    def join_oversized(how: str) -> DataFrame:
        if n_oversized <= small.BROADCAST_IDS:
            return join_null_safe(turns, F.broadcast(oversized_ids), ["conv_id"], how)
        return join_salted(turns, oversized_ids, ["conv_id"], ["turn", "text"], how)

    ranked = with_rank(
        join_oversized("left_semi").distinct(),
        "no",
        ["unnumbered", "turn", "speaker", "text"],
        ["conv_id"],
    )
    is_system = F.coalesce(F.col("speaker").isin(*system_speakers), F.lit(False))
    is_participant = F.col("speaker").isNotNull() & ~is_system
    part_index = F.floor((F.col("no") - 1) / max_turns)
    with_stats = with_group_aggregates(
        ranked,
        ["conv_id"],
        ["no"],
        having=F.col("has_participant"),
        has_participant=F.bool_or(is_participant),
        first_spoken=F.min(F.when(~is_system, F.col("no"))),
        last_part=F.max(part_index),
    )
    end_part = F.when(
        F.col("no") < F.col("first_spoken"), F.col("last_part")
    ).otherwise(part_index)
    split_turns = with_stats.select(
        *turns.columns, F.explode(F.sequence(part_index, end_part)).alias("part")
    )
    return (
        join_oversized("left_anti")
        .withColumn("part", null_part)
        .unionByName(split_turns)
    )


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Render each conversation in ``turns`` (conv_id, turn, text and ``speaker_col``) once per participant.

    Returns (conv_id, part, perspective, n_turns, messages, text, loss_spans). In ``messages`` (role, name, content,
    train), the participant has the assistant role and is marked for training. Other participants are named users, and
    ``system_speakers`` keep the system role. ``loss_spans`` gives the same loss mask as offsets into ``text``.

    To bound example size, conversations longer than ``max_turns`` are split into parts, each rendered for the
    participants who speak in it. Leading system turns are repeated at the start of every later part and do not count
    toward its limit. A part in which no participant speaks is rendered once, with a null perspective and no loss
    spans, so no turn is lost.

    Turns are deduplicated and ordered by turn number (nulls last), speaker and text. Null text is treated as empty. A
    null speaker becomes the user ``unknown`` and gets no perspective, so a conversation with no named participant
    produces no rows. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("An example must hold at least one turn")
    normalized = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("unnumbered", "turn", "speaker", "text"))
    )
    parts = (
        _split_conversations(normalized, max_turns, system_speakers)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    participants = F.array_except("turns.speaker", F.lit([None, *system_speakers]))
    examples = parts.withColumn("perspective", F.explode_outer(participants))
    examples = examples.filter(
        F.col("perspective").isNotNull() | F.col("part").isNotNull()
    ).fillna(0, "part")

    def to_message(turn: Column) -> Column:
        is_assistant = F.coalesce(turn["speaker"] == F.col("perspective"), F.lit(False))
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["speaker"].isin(*system_speakers), "system")
            .otherwise("user")
        )
        name = template.defused(
            F.regexp_replace(
                F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"\s", "_"
            )
        )
        return F.struct(
            role.alias("role"),
            F.when(role == "user", name).alias("name"),
            template.defused(turn["text"]).alias("content"),
            is_assistant.alias("train"),
        )

    messages = F.col("messages")
    return compute_once(
        examples, {"messages": F.transform("turns", to_message)}
    ).select(
        "conv_id",
        "part",
        "perspective",
        F.size(messages).alias("n_turns"),
        messages,
        template.render(messages).alias("text"),
        template.loss_spans(messages).alias("loss_spans"),
    )
