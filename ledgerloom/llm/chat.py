"""Format conversations with an arbitrary chat template, treated as a black box.

The template is rendered incrementally: on the first turn, the first two, and so on. The suffix each
render appends is that turn's span. If a render changes earlier output, the template rewrites
history (for example, by stripping earlier reasoning) and the conversation is flagged.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.chat_templates import ChatTemplate, Turn, render_chatml
from ledgerloom.llm.frames import materialise

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, piece int, formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)
# The probes differ at both ends, so any prefix or suffix their renders share is template text.
_PROBES = ("A", "B")
_CHARACTERS_PER_BATCH = 4 << 20


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = render_chatml,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Render rows of conv_id, turn, role and text as training examples.

    The result has conv_id, part, piece, formatted, rewrites_history, ``turns`` (the span of each
    turn and of its text) and ``loss_spans`` (the text spans of ``trained_roles``). Spans are
    zero-based, end-exclusive character offsets.

    A conversation of up to ``max_turns`` rows becomes one example, with part and piece 0 and
    ``is_whole`` set. A longer one is partitioned across tasks by turn number into examples of at
    most ``max_turns`` turns, ordered by part and piece; no turn is dropped or truncated. Filtering
    on ``is_whole`` skips the shuffle and rendering of the other branch.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, batch_chars = [], 0
        for example in _generate_examples(batches, template, max_turns):
            examples.append(example)
            batch_chars += len(example["formatted"]) + 100 * len(example["turns"])
            if batch_chars >= _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(examples, schema)
                examples, batch_chars = [], 0
        yield pa.RecordBatch.from_pylist(examples, schema)

    def format_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        return (
            df.repartition("conv_id", "part")
            .sortWithinPartitions(
                "conv_id", "part", asc_nulls_last("turn"), "role", "text"
            )
            .mapInArrow(render_batches, _FORMATTED_SCHEMA)
            .withColumn("is_whole", lit(is_whole))
        )

    trained_turns = F.filter("turns", lambda turn: turn["role"].isin(*trained_roles))
    loss_spans = transform(
        trained_turns,
        lambda turn: struct(
            turn["text_start"].alias("start"), turn["text_end"].alias("end")
        ),
    )
    whole_df, split_df = _split_long_conversations(turns, max_turns)
    return (
        format_turns(whole_df, True)
        .union(format_turns(split_df, False))
        .withColumn("loss_spans", loss_spans)
    )


def locate_turns(template: ChatTemplate, turns: Sequence[Turn]) -> dict:
    """Return the ``formatted`` conversation, its ``turns`` with spans, and ``rewrites_history``.

    If the template rewrites history, offsets from partial renders do not apply to the final one.
    Each text is then located by substituting probes into the full conversation, and a turn spans
    from the end of the previous text to the end of its own.
    """
    spans, previous = [], ""
    for count, turn in enumerate(turns, 1):
        formatted = template(turns[:count])
        if not formatted.startswith(previous):
            return _locate_turns_in_final_render(template, turns)
        text_span = _text_span(
            template, turns[:count], count - 1, formatted, len(previous)
        )
        spans.append((turn.role, len(previous), len(formatted), *text_span))
        previous = formatted
    return {"formatted": previous, "turns": spans, "rewrites_history": False}


def _locate_turns_in_final_render(
    template: ChatTemplate, turns: Sequence[Turn]
) -> dict:
    formatted, spans, start = template(turns), [], 0
    for index, turn in enumerate(turns):
        text_start, text_end = _text_span(template, turns, index, formatted, start)
        end = len(formatted) if index == len(turns) - 1 else text_end
        spans.append((turn.role, start, end, text_start, text_end))
        start = end
    return {"formatted": formatted, "turns": spans, "rewrites_history": True}


def _text_span(
    template: ChatTemplate,
    turns: Sequence[Turn],
    index: int,
    formatted: str,
    start: int,
) -> tuple[int, int]:
    """Find the text span of turn ``index`` from ``start`` on; empty if the template omits it."""
    render_a, render_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])[
            start:
        ]
        for probe in _PROBES
    )
    if render_a == render_b:
        return start, start
    renders = [formatted[start:], render_a, render_b]
    prefix_length = _common_prefix_length(renders)
    suffix_length = _common_prefix_length(
        [render[prefix_length:][::-1] for render in renders]
    )
    return start + prefix_length, len(formatted) - suffix_length


def _common_prefix_length(strings: Sequence[str]) -> int:
    """Return the length of the longest common prefix of ``strings``."""
    low, high = min(strings), max(strings)
    lengths = range(1, len(low) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not high.startswith(low[:length])
    )


def _generate_examples(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, max_turns: int
) -> Iterator[dict]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
        piece = 0
        while turns := [
            Turn(row["role"], row["text"]) for row in islice(group, max_turns)
        ]:
            example_key = {"conv_id": conv_id, "part": part, "piece": piece}
            yield example_key | locate_turns(template, turns)
            piece += 1


def _split_long_conversations(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return conversations within the limit, and the rest in parts of about ``max_turns`` rows."""
    df = turns.select(col("conv_id").cast("long"), "turn", "role", "text")
    turn_no = col("turn").cast("double")
    oversized_df = (
        df.groupBy(col("conv_id").alias("long_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(turn_no).alias("low"),
            F.max(turn_no).alias("high"),
        )
        .where(col("n_rows") > max_turns)
    )
    part_width = (col("high") - col("low") + 1) * max_turns / col("n_rows")
    part = floor((coalesce(turn_no, "high") - col("low")) / part_width)
    filled_df = df.fillna("", ["role", "text"])
    oversized_df = materialise(oversized_df, "long-chats")
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    whole_df = filled_df.join(oversized_df, join_condition, "left_anti").withColumn(
        "part", lit(0)
    )
    split_df = filled_df.join(oversized_df, join_condition).withColumn(
        "part", coalesce(part, lit(0))
    )
    return whole_df, split_df.select(*whole_df.columns)
