"""Build training examples from multi-party conversations, one per participant's perspective.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.operators.ordered import (
    Order,
    group_sum,
    rows_before,
    with_running_aggregates,
)

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: the `start` token, a role line, the content, the `end` token, a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape special tokens in `text` by inserting a space, to prevent message injection."""
        for token in (self.start, self.end):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation of `(conv_id, turn, <speaker_col>, text)` rows per participant.

    That participant takes the `assistant` role and all others become `user name=...`. The system
    speaker stays `system` and gets no example of its own. Returns `conv_id`, `part`, `perspective`,
    `messages` (role, name, content), `text`, `mask`, `n_turns`, `n_chars` and `n_trained_chars`.
    `mask` is the loss mask: the spans of `text` covering the content and end token of each
    assistant message, as zero-based, end-exclusive code point offsets.

    By default a conversation of any length is rendered as part 0, so every reply has full context.
    With `turns_per_part`, it is split into parts that each train on that many turns and are
    rendered for the speakers of those turns. Later parts start with all earlier system messages and
    the previous part's turns, excluded from the loss mask, so each turn is still trained on once.

    Texts are never truncated and duplicate rows are dropped. Turns are ordered by number (nulls
    last), then by speaker and text. Null text is treated as empty, a null or blank speaker becomes
    `unknown`, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    Empty input and system-only conversations produce no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    speaker_name = F.trim(
        F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " ")
    )
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    order_by = [F.asc_nulls_last("turn"), "speaker", "text"]
    if turns_per_part is None:
        part_turns_df = cleaned_df.withColumns(
            {"part": F.lit(0).cast("long"), "is_context": F.lit(False)}
        )
    else:
        part_turns_df = _split_into_parts(
            cleaned_df, order_by, turns_per_part, template
        )
    # Compute each turn's end offset with no speaker as assistant; loss masks are derived from it.
    base_message = _render_message(
        _build_message(F.struct("speaker", "text"), F.lit(None), template), template
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_struct = F.struct("heard_until", "speaker", "text", "is_context")
    parts_df = (
        part_turns_df.withColumn(
            "heard_until", F.sum(F.length(base_message)).over(running_window)
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    speakers = F.filter("turns", lambda turn: ~turn["is_context"])["speaker"]
    participants = F.array_remove(F.array_distinct(speakers), template.system_speaker)
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("perspective"), template)
    )
    examples_df = (
        parts_df.withColumn("perspective", F.explode(participants))
        .withColumn("messages", messages)
        .withColumn(
            "rendered",
            F.transform("messages", lambda message: _render_message(message, template)),
        )
        .withColumn("mask", _build_loss_mask(template))
        .withColumn("text", F.array_join("rendered", ""))
    )
    n_trained_chars = F.aggregate(
        "mask", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples_df.select(
        *("conv_id", "part", "perspective", "messages", "text", "mask"),
        F.size("messages").alias("n_turns"),
        F.length("text").alias("n_chars"),
        n_trained_chars.alias("n_trained_chars"),
    )


def _split_into_parts(
    turns_df: DataFrame, order_by: Order, part_size: int, template: ChatTemplate
) -> DataFrame:
    """Assign each turn to a `part` and add `is_context` copies for later parts that need it."""
    numbered_df = with_running_aggregates(
        turns_df,
        ["conv_id"],
        order_by,
        position=rows_before(),
        total=group_sum(F.lit(1)),
    )
    turn_part = F.expr(f"position div {part_size}")
    max_part = F.expr(f"(total - 1) div {part_size}")
    is_system = F.col("speaker") == template.system_speaker
    last_context_part = F.when(is_system, max_part).otherwise(
        F.least(turn_part + 1, max_part)
    )
    exploded_df = numbered_df.withColumn(
        "part", F.explode(F.sequence(turn_part, last_context_part))
    )
    return exploded_df.withColumn("is_context", F.col("part") != turn_part)


def _build_message(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    role = (
        F.when(turn["speaker"] == template.system_speaker, "system")
        .when(turn["speaker"] == perspective, "assistant")
        .otherwise("user")
    )
    return F.struct(
        role.alias("role"),
        F.when(role == "user", template.defused(turn["speaker"])).alias("name"),
        template.defused(turn["text"]).alias("content"),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    role_line = F.concat_ws(" name=", message["role"], message["name"])
    prefix = F.lit(template.start)
    suffix = F.lit(f"{template.end}\n")
    return F.concat(prefix, role_line, F.lit("\n"), message["content"], suffix)


def _build_loss_mask(template: ChatTemplate) -> Column:
    """Build the assistant message spans, adjusting offsets for each shorter assistant role line."""
    perspective = F.col("perspective")
    role_length_diff = (
        F.length(template.defused(perspective)) + len("user name=") - len("assistant")
    )

    def build_span(turn: Column, index: Column) -> Column:
        end = (turn["heard_until"] - (index + 1) * role_length_diff - 1).cast("int")
        start = end - len(template.end) - F.length(template.defused(turn["text"]))
        return F.when(
            ~turn["is_context"], F.struct(start.alias("start"), end.alias("end"))
        )

    assistant_turns = F.filter("turns", lambda turn: turn["speaker"] == perspective)
    return F.array_compact(F.transform(assistant_turns, build_span))
