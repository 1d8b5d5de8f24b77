"""Convert multi-speaker conversations into one training example per speaker. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    nullif,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from scaletrend.llm.joins import materialize_hot_keys
from scaletrend.llm.texts import sanitised_text
from scaletrend.operators.skew import apply_by_skew, adaptive_skew_join, add_row_number
from scaletrend.sources.scratch import materialize

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM, UNKNOWN = "system", "unknown"
TURNS_PER_PART = 512

# ``conv_id`` is wrapped in a struct to make joins null-safe.
_CONVERSATION_KEY = ["conversation"]


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    turns_per_part: int = TURNS_PER_PART,
    hot_rows: int | None = None,
) -> DataFrame:
    """Render each conversation in ``(conv_id, turn, speaker, text)`` as ChatML, once per participant.

    The participant named by ``perspective`` gets the ``assistant`` role, and all others get ``user name=...``. The
    ``system`` speaker keeps its role and has no perspective, so a system-only conversation produces no rows.

    A training example always covers a full conversation. To bound row size, it is split into ``n_parts`` rows of up to
    ``turns_per_part`` turns: ``(conv_id, perspective, part, n_turns, text, loss_spans, n_loss_chars, offset,
    n_parts)``, where ``text`` is the slice of the example starting at ``offset``. Use :func:`assemble_examples` to
    reassemble them. ``loss_spans`` are the zero-based, half-open ``(start, end)`` character ranges of the example that
    count towards the loss: the assistant's messages and their end delimiters. Everything else is masked. Conversations
    with more than ``hot_rows`` turns are numbered and rendered across multiple tasks.

    Turns are ordered by ``turn``, nulls last, with ties broken by speaker and text hash. Duplicate rows are dropped.
    Null text is treated as empty, a null or empty speaker becomes ``unknown``, and all rows with a null ``conv_id``
    form one conversation. Delimiters inside a message are escaped with a space after the ``<`` to prevent turn
    injection. Other columns are ignored, and empty input produces an empty result.
    """
    speaker_col = coalesce(nullif(col(speaker), lit("")), lit(UNKNOWN)).alias("speaker")
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        speaker_col,
        sha2(sanitised_text(), 256).alias("digest"),
    )
    escaped_text = regexp_replace(sanitised_text(), r"<(?=\|im_(start|end)\|>)", "< ")
    keyed_df = turns.select(
        struct("conv_id").alias("conversation"),
        sort_key.alias("order"),
        speaker_col,
        escaped_text.alias("said"),
    )

    def render_regular_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(_CONVERSATION_KEY)
        numbered_df = (
            df.repartition(*_CONVERSATION_KEY)
            .distinct()
            .withColumn("nth", row_number().over(window.orderBy("order")))
        )
        speakers = flatten(collect_list(array_distinct("turns.speaker")).over(window))
        parts_df = _parts(numbered_df, turns_per_part).withColumn(
            "speakers", array_distinct(speakers)
        )
        rendered_df = _render_parts(
            parts_df.withColumn("perspective", explode("speakers"))
        )
        return rendered_df.withColumns(_part_position_columns(F.length("text")))

    def render_hot_keys(df: DataFrame) -> DataFrame:
        speakers_df = df.select(
            *_CONVERSATION_KEY, col("speaker").alias("perspective")
        ).distinct()
        parts_df = _parts(
            add_row_number(df.distinct(), _CONVERSATION_KEY, "order"), turns_per_part
        )
        rendered_df = materialize(
            _render_parts(adaptive_skew_join(parts_df, speakers_df, _CONVERSATION_KEY))
        )
        join_keys = [*_CONVERSATION_KEY, "perspective", "part"]
        lengths_df = rendered_df.select(*join_keys, F.length("text").alias("length"))
        return rendered_df.join(
            lengths_df.withColumns(_part_position_columns(col("length"))).drop(
                "length"
            ),
            join_keys,
        )

    def shift_by_offset(span: Column) -> Column:
        return struct(
            *((span[bound] + col("offset")).alias(bound) for bound in ("start", "end"))
        )

    positioned_df = apply_by_skew(
        keyed_df,
        materialize_hot_keys(keyed_df, _CONVERSATION_KEY, hot_rows),
        render_regular_keys,
        render_hot_keys,
    )
    shifted_df = positioned_df.withColumn(
        "loss_spans", transform("loss_spans", shift_by_offset)
    )
    return shifted_df.select(
        "conversation.conv_id", *shifted_df.drop(*_CONVERSATION_KEY).columns
    )


def assemble_examples(parts_df: DataFrame) -> DataFrame:
    """Concatenate parts into one ``(conv_id, perspective, text, loss_spans)`` row per example.

    Intended for trainers that can handle a full example in a single row.
    """
    sorted_parts = sort_array(collect_list(struct("part", "text", "loss_spans"))).alias(
        "parts"
    )
    example_cols = array_join("parts.text", "").alias("text"), flatten(
        "parts.loss_spans"
    ).alias("loss_spans")
    return (
        parts_df.groupBy("conv_id", "perspective")
        .agg(sorted_parts)
        .select("conv_id", "perspective", *example_cols)
    )


def _part_position_columns(length: Column) -> dict[str, Column]:
    window = Window.partitionBy(*_CONVERSATION_KEY, "perspective").orderBy("part")
    preceding, all_parts = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    return {
        "offset": zeroifnull(F.sum(length).over(preceding)),
        "n_parts": count("*").over(all_parts),
    }


def _parts(numbered_df: DataFrame, turns_per_part: int) -> DataFrame:
    part = floor((col("nth") - 1) / turns_per_part).alias("part")
    turn = struct(col("nth").cast("long").alias("nth"), "speaker", "said")
    return numbered_df.groupBy(*_CONVERSATION_KEY, part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _render_parts(parts_df: DataFrame) -> DataFrame:
    rendered_df = parts_df.filter(col("perspective") != SYSTEM).withColumn(
        "turns", transform("turns", _render_turn)
    )
    masked_df = rendered_df.withColumn("loss_spans", _compute_loss_spans(col("turns")))
    text = array_join(
        transform(
            "turns", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
        ),
        "",
    )
    loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return masked_df.select(
        *_CONVERSATION_KEY,
        "perspective",
        "part",
        size("turns").cast("long").alias("n_turns"),
        text.alias("text"),
        "loss_spans",
        loss_chars.alias("n_loss_chars"),
    )


def _render_turn(turn: Column) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    user_role = concat(
        lit("user name="), regexp_replace(turn["speaker"], r"[\x00-\x20<>|]+", "_")
    )
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(user_role)
    )
    header = concat(lit(TURN_START), role, lit("\n"))
    body = concat(turn["said"], lit(TURN_END))
    return struct(is_assistant.alias("own"), header.alias("header"), body.alias("body"))


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["own"], appended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_value = struct(
        lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
