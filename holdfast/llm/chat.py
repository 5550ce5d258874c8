"""Convert multi-speaker conversations into one training dialogue per speaker."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.columns import bind, quoted_column, prefix_scan, sanitized_text
from holdfast.operators.lookups import lookup_join

UNKNOWN_SPEAKER = "unknown"
PART_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"
    own_role: str = "assistant"
    other_role: str = "user name="

    def escape(self, text: Column) -> Column:
        """Insert a space after the first character of each marker, so that content cannot open or close a message."""
        patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )
        has_marker = text.contains(self.start) | text.contains(self.end)
        return when(
            has_marker, regexp_replace(text, "|".join(patterns), " ")
        ).otherwise(text)


def render_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant and others as named users.

    Returns ``conv_id``, ``perspective`` (the participant), ``part``, ``section``, ``n_turns``, ``text``, ``mask`` and
    ``n_masked_chars``. The loss mask lists the spans to train on: the participant's messages, including end markers.
    ``system_speakers`` always take the system role and get no perspective of their own, so a conversation with no
    other speakers produces no rows.

    Long conversations are split to bound row and task size. ``part`` is the turn number divided by ``part_turns``.
    ``section`` is 0 unless duplicate turn numbers push a part beyond twice that size. To rebuild the full dialogue,
    concatenate a perspective's texts ordered by part (nulls first) and section.

    Null speakers become ``unknown`` and null text is treated as empty. Null turn numbers sort first, and null
    conversation IDs form one conversation. Rows are deduplicated on all four columns; remaining ties are broken by a
    hash of speaker and text. Whitespace in speaker names is replaced with ``_``. Other columns are ignored.
    """
    speaker = coalesce(quoted_column(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER))
    df = turns.select(
        quoted_column(conversation_col),
        quoted_column(turn_col).cast("bigint"),
        speaker,
        sanitized_text(text_col),
    )
    df = df.toDF("conv_id", "turn", "speaker", "text")
    bucketed = _assign_turn_buckets(df, part_turns)

    # Join participants to the bucket keys only, so that the message text is shuffled just once.
    speakers = (
        df.filter(~col("speaker").isin(*system_speakers))
        .select("conv_id", "speaker")
        .distinct()
    )
    perspectives = (
        bucketed.select("place")
        .distinct()
        .join(speakers, col("place.conv_id").eqNullSafe(col("conv_id")))
    )
    messages = sort_array(collect_set(struct("turn", "tie", "speaker", "text")))
    dialogues = bucketed.groupBy("place").agg(messages.alias("messages"))
    rendered = dialogues.join(
        perspectives.select("place", col("speaker").alias("perspective")), "place"
    ).withColumn(
        "rendering",
        _render_messages(
            col("messages"), col("perspective"), system_speakers, template
        ),
    )
    return rendered.select(
        "place.conv_id", "perspective", "place.part", "place.section", "rendering.*"
    ).withColumn(
        "n_masked_chars",
        aggregate(
            "mask", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
        ),
    )


def _assign_turn_buckets(df: DataFrame, part_turns: int) -> DataFrame:
    """Add ``tie``, a tiebreaker in [0, 1) for rows of the same turn, and ``place``, a size-bounded bucket's key."""
    turn_offset = pmod("turn", lit(part_turns))
    df = df.withColumn(
        "part", call_function("div", col("turn") - turn_offset, lit(part_turns))
    )
    split_counts = df.groupBy("conv_id", "part").agg(
        ceil(count("*") / part_turns).alias("splits")
    )
    df = df.withColumn(
        "tie", shiftrightunsigned(xxhash64("speaker", "text"), 32) / 2**32
    )
    df = lookup_join(df, split_counts.filter("splits > 2"), ["conv_id", "part"], "tie")
    section = coalesce(turn_offset, lit(0)) * col("splits") + floor(
        col("tie") * col("splits")
    )
    return df.withColumn(
        "place", struct("conv_id", "part", coalesce(section, lit(0)).alias("section"))
    )


def _render_messages(
    messages: Column,
    perspective: Column,
    system_speakers: Sequence[str],
    template: ChatTemplate,
) -> Column:
    def format_message(message: Column) -> Column:
        is_assistant = message.speaker == perspective
        name = regexp_replace(template.escape(message.speaker), r"(?U)\s", "_")
        role = when(is_assistant, template.own_role).when(
            message.speaker.isin(*system_speakers), template.system_role
        )
        role = role.otherwise(concat(lit(template.other_role), name))
        body = concat(template.escape(message.text), lit(template.end))
        text = concat(lit(template.start), role, lit("\n"), body, lit("\n"))
        return struct(
            text.alias("text"), when(is_assistant, length(body)).alias("trained")
        )

    def build_mask_span(message: Column, end: Column) -> Column:
        return struct(
            (end - 1 - message.trained).alias("start"), (end - 1).alias("end")
        )

    def concat_messages(formatted: Column) -> Column:
        end_offsets = prefix_scan(
            transform(formatted, lambda message: length(message.text).cast("bigint")),
            lambda a, b: a + b,
        )
        return struct(
            size(formatted).cast("bigint").alias("n_turns"),
            array_join(formatted.text, "").alias("text"),
            F.filter(
                zip_with(formatted, end_offsets, build_mask_span),
                lambda span: span.start.isNotNull(),
            ).alias("mask"),
        )

    return bind(transform(messages, format_message), concat_messages)
