"""Build chat training examples from dialogues, one from each participant's perspective.

The participant's own messages get the assistant role and are the training targets. Other speakers
become named users, and system messages keep their role. Only Spark SQL functions are used, and the
texts are shuffled once, before being exploded by participant.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapwise.llm.corpus import text_or_empty, working_tables
from lapwise.operators.joins import join_group
from lapwise.operators.windows import WindowOrdering, sum_of, with_preceding
from lapwise.storage import materialize

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
MESSAGES_PER_SEGMENT = 2048

_MESSAGE_KEY = ["conv_id", "turn", "speaker", "text_hash"]
_SEGMENT_KEY = ["conv_id", "segment"]


class ChatTemplate(NamedTuple):
    """Delimiters used to render a chat message.

    The layout is `opening`, role, optionally `name` and the speaker, `body`, content, `closing`,
    `between`.
    """

    opening: str = "<|im_start|>"
    name: str = " name="
    body: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"


def _to_chat_message(message: Column, is_assistant: Column) -> Column:
    speaker = message["speaker"]
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .otherwise("user")
    )
    return struct(
        message["turn"].alias("turn"),
        role.alias("role"),
        when(role == "user", speaker).alias("name"),
        message["text"].alias("content"),
        is_assistant.alias("learned"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    name = concat(lit(template.name), regexp_replace(message["name"], r"\s", "_"))
    return concat_ws(
        "", lit(template.opening), message["role"], name, lit(template.body)
    )


def _segment_long_dialogues(messages_df: DataFrame, segment_messages: int) -> DataFrame:
    """Return the `segment` and `length` of each message in dialogues that span multiple segments.

    Long dialogues are rare. Their messages are numbered across range partitions so that no single
    task processes a whole dialogue. The result is materialized so that Spark knows its size and can
    join it without shuffling the texts.
    """
    with working_tables(messages_df.sparkSession, "long-dialogues") as materialize_temp:
        long_dialogues_df = materialize_temp(
            messages_df.groupBy("conv_id")
            .count()
            .where(col("count") > segment_messages)
        )
        keys_df = join_group(messages_df, long_dialogues_df, ["conv_id"], "left_semi")
        keys_df = keys_df.select(
            *_MESSAGE_KEY, length("text").alias("length")
        ).distinct()
        partitioned_df = keys_df.repartitionByRange(*_MESSAGE_KEY).withColumn(
            "range", spark_partition_id()
        )
        ordering = WindowOrdering(
            _MESSAGE_KEY[:1], _MESSAGE_KEY[1:], [col("range")], crowded=lit(True)
        )
        numbered_df = with_preceding(
            materialize_temp(partitioned_df), ordering, before=sum_of(lit(1))
        )
        segment = floor(col("before") / segment_messages).alias("segment")
        return materialize(
            numbered_df.select(*_MESSAGE_KEY, "length", segment), "segments"
        )


def _compute_participant_offsets(
    segmented_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute the start `offset` of each segment of a long dialogue, for each participant."""
    empty_message = struct("turn", "speaker", lit("").alias("text"))
    assistant_header_length, other_header_length = (
        length(
            _render_header(_to_chat_message(empty_message, lit(is_assistant)), template)
        )
        for is_assistant in (True, False)
    )
    message_length = (
        other_header_length + col("length") + len(template.closing + template.between)
    )
    segments_df = segmented_df.groupBy(*_SEGMENT_KEY).agg(
        F.sum(message_length).alias("length")
    )
    non_system_df = segmented_df.where(col("speaker") != SYSTEM_SPEAKER).withColumn(
        "participant", col("speaker")
    )
    length_deltas_df = non_system_df.groupBy(*_SEGMENT_KEY, "participant").agg(
        F.sum(assistant_header_length - other_header_length).alias("gain")
    )
    views_df = join_group(
        segments_df,
        non_system_df.select("conv_id", "participant").distinct(),
        ["conv_id"],
    )
    views_df = join_group(
        views_df, length_deltas_df, [*_SEGMENT_KEY, "participant"], "left"
    )
    rendered_length = col("length") + zeroifnull("gain")
    cumulative_length = F.sum(rendered_length).over(
        Window.partitionBy("conv_id", "participant").orderBy("segment")
    )
    participants = array("participant").alias("audience")
    offset = (cumulative_length - rendered_length).alias("offset")
    return materialize(
        views_df.select(*_SEGMENT_KEY, participants, offset), "audiences"
    )


def _build_participant_views(
    messages_df: DataFrame, template: ChatTemplate, segment_messages: int
) -> DataFrame:
    """Return each segment's messages as `dialogue`, once per `participant` in the full dialogue."""
    messages_df = messages_df.withColumn("text_hash", xxhash64("text"))
    segmented_df = _segment_long_dialogues(messages_df, segment_messages)
    segments_df = (
        join_group(messages_df, segmented_df, _MESSAGE_KEY, "left")
        .groupBy("conv_id", zeroifnull("segment").alias("segment"))
        .agg(
            sort_array(collect_set(struct("turn", "speaker", "text"))).alias("dialogue")
        )
    )
    speakers = array_remove(array_distinct("dialogue.speaker"), SYSTEM_SPEAKER)
    return join_group(
        segments_df,
        _compute_participant_offsets(segmented_df, template),
        _SEGMENT_KEY,
        "left",
    ).select(
        *_SEGMENT_KEY,
        explode(coalesce("audience", speakers)).alias("participant"),
        zeroifnull("offset").alias("offset"),
        "dialogue",
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.closing + template.between)
    rendered = transform(
        messages, lambda m: concat(_render_header(m, template), m["content"], suffix)
    )
    return array_join(rendered, "")


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["learned"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + len(template.between)).alias("length"), spans.alias("spans")
        )

    acc_schema = "struct<length: long, spans: array<struct<start: long, end: long>>>"
    return aggregate(
        messages, struct("offset", array()).cast(acc_schema), accumulate_spans
    )["spans"]


def _has_markup(messages: Column, template: ChatTemplate) -> Column:
    delimiters = array_remove(lit([template.opening, template.closing]), "")

    def contains_delimiter(message: Column) -> Column:
        name = coalesce(message["name"], lit(""))
        content = message["content"]
        return exists(
            delimiters,
            lambda delimiter: name.contains(delimiter) | content.contains(delimiter),
        )

    return exists(messages, contains_delimiter)


def render_dialogues_per_participant(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_messages: int = MESSAGES_PER_SEGMENT,
) -> DataFrame:
    """Render each dialogue in `turns_df` (`conv_id`, `turn`, `text`, speaker) per participant.

    Returns `conv_id`, `segment`, `participant`, `messages` (`turn`, `role`, `name`, `content`,
    `learned`), the rendered `text` and its `loss_spans`. Each span covers the content and closing
    delimiter of one of the participant's messages, in code points, end exclusive. Content is never
    escaped, so an opening or closing delimiter inside it could be parsed as an extra message.
    `has_markup` flags rows with such a content or name so they can be excluded from training.

    Each row holds at most `segment_messages` messages, which bounds row size for long dialogues.
    Every participant gets every segment, and concatenating the segment texts in order gives the
    full rendering. Both a segment's start `offset` and its spans are relative to that rendering.

    Messages are ordered by turn (nulls first), speaker and text. Identical rows are deduplicated.
    Null texts are treated as empty, null speakers as `unknown`, and rows with a null `conv_id` as
    one dialogue. The system is not a participant, so system-only dialogues produce no rows, nor
    does empty input. Content is never truncated. Other columns are ignored.
    """
    messages_df = turns_df.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    chat_messages = transform(
        "dialogue", lambda m: _to_chat_message(m, m["speaker"] == col("participant"))
    )
    return (
        _build_participant_views(messages_df, template, segment_messages)
        .withColumn("messages", chat_messages)
        .withColumn("text", _render_messages(col("messages"), template))
        .withColumn("loss_spans", _compute_loss_spans(col("messages"), template))
        .withColumn("has_markup", _has_markup(col("messages"), template))
        .drop("dialogue")
    )
