"""Checksums computed from formatted ChatML, for reconciliation with the source conversations."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.chat_templates import parse_chatml, unescape

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)
_ROWS_PER_BATCH = 10_000


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute one digest row per conversation, using only ``format_conversations`` output.

    ``turns_sha256`` covers role, line feed, text and line feed of each parsed turn. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans. Whole conversations need no
    shuffle. A split conversation must be hashed in order, so its examples are streamed
    sequentially through a single task.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (_digest(*group) for group in groupby(rows, itemgetter("conv_id")))
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    texts = examples.drop("turns")
    split_df = (
        texts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    whole_df = texts.where("is_whole")
    return whole_df.mapInArrow(digest_batches, _DIGEST_SCHEMA).union(
        split_df.mapInArrow(digest_batches, _DIGEST_SCHEMA)
    )


def _digest(conv_id: int | None, examples: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for example in examples:
        formatted = example["formatted"]
        stats["formatted_chars"] += len(formatted)
        stats["rewrites_history"] |= example["rewrites_history"]
        for role, text in parse_chatml(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for span in example["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            stats["loss_chars"] += len(text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **stats, **digests}
