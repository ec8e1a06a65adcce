"""Round-trip tests for binary token shards, using synthetic texts."""

import shutil
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from ledgerloom.llm.token_store import TokenShard, read_token_store, write_token_store
from ledgerloom.session import session_settings
from tests.llm.corpora import documents, random_text

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
}


@pytest.fixture
def store(folder):
    return f"{folder}/a %20 store"


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_in_id_order_across_shards(
    spark, store, encoder, encode_whole, end_id, id_type
):
    rows = [(i * 7 % 400, random_text(i, i % 30)) for i in range(400)]
    rows += [(-(2**63), "!"), (2**63 - 1, "世界 😀"), (None, "nameless"), (None, None)]
    rows += [(500, None), (5, "again"), (5, "again"), (501, random_text(1, 100_000))]
    with session_settings(spark, SMALL_TASKS_CONF):
        write_token_store(
            documents(spark, rows), store, encoder, end_id, shard_tokens=1000
        )
    stored_rows = read_token_store(spark, store).orderBy("start").collect()

    token_ids_by_text = {
        text: np.array([*encode_whole(text).ids, end_id], "<u4") for _, text in rows
    }
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, token_ids_by_text[text].tobytes()) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start + row.n_tokens for row in stored_rows] == [
        *accumulate(len(row.ids) // 4 for row in stored_rows)
    ]
    shard_files = sorted(Path(store, "shards").glob("*.ids"))
    ids_on_disk = np.concatenate([np.fromfile(file, id_type) for file in shard_files])
    assert len(shard_files) > 8
    assert ids_on_disk.astype("<u4").tobytes() == b"".join(
        row.ids for row in stored_rows
    )


def test_document_lookup_uses_compact_index(spark, store, encoder, encode_whole):
    rows = [(2 * i, random_text(i, 40)) for i in range(2000)]
    write_token_store(documents(spark, rows), f"file://{store}", encoder)
    [index_path] = Path(store, "shards").glob("*.index")
    assert index_path.stat().st_size < 2 * len(rows)

    shard = TokenShard(store, index_path.stem)
    assert shard.tokens(shard.position_of(2468)).tolist() == [
        *encode_whole(rows[1234][1]).ids,
        0,
    ]
    assert [shard.position_of(doc_id) for doc_id in (-1, 0, 3, 4000)] == [
        None,
        0,
        None,
        None,
    ]

    # Simulate orphaned files from a failed task attempt, then a truncated shard.
    for file in (index_path, index_path.with_suffix(".ids")):
        shutil.copy(file, file.with_stem("00000000-000000-failed"))
    assert read_token_store(spark, store).count() == len(rows)
    index_path.with_suffix(".ids").write_bytes(b"\0\0")
    with pytest.raises(ValueError, match="shorter"):
        shard.tokens(0)


def test_empty_store_can_be_read_but_not_overwritten(spark, store, encoder):
    write_token_store(documents(spark, []), store, encoder)
    assert read_token_store(spark, store).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(1, "a")]), store, encoder)
