"""Tests for the command-line interface."""

import json
import shlex
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom import cli
from ledgerloom.ledger.model import ACCOUNT_MONTH_KEY, DATABASE_TEXT_TYPES, amounts
from ledgerloom.ledger.sql import LEDGER_END_TO_END_STREAM
from ledgerloom.sources.jdbc import session_database
from ledgerloom.sources.lines import stream_lines
from ledgerloom.sources.tables import table_path
from tests.books import (
    BALANCES_SCHEMA,
    CHART_SCHEMA,
    RECORDS_SCHEMA,
    make_account,
    make_balance,
    posting,
    make_records,
)
from tests.builders import Inbox, make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_lists_and_runs_queries_and_rejects_unknown_names(spark, small_tables, capsys):
    cli.main(["queries"])
    assert "largest_voucher_items" in capsys.readouterr().out
    cli.main(["query", "largest_voucher_items", small_tables])
    assert "subject_amount" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(["query", "nothing", small_tables])


def test_ledger_is_initialised_updated_compacted_and_exported(
    spark, small_tables, folder
):
    balances, chart, vouchers = (
        table_path(small_tables, name)
        for name in ("subject_balances", "subject_info", "voucher_messages")
    )
    ledger = f"{folder}/books"
    postings = f"{folder}/postings"
    rejects = f"{folder}/rejects"
    cli.main(["start-books", balances, ledger])
    cli.main(["stage-one", vouchers, postings, rejects, f"{folder}/one"])
    cli.main(["stage-two", postings, chart, ledger, rejects, f"{folder}/two", "202403"])
    cli.main(["compact", ledger])
    cli.main(["export", ledger, "--output", f"{folder}/export"])

    exported_df = spark.read.parquet(f"{folder}/export")
    actual_df = exported_df.select(
        *ACCOUNT_MONTH_KEY, *amounts("initial", "current", "ending")
    )
    assert_matches_sql(actual_df, LEDGER_END_TO_END_STREAM, small_tables)


def test_stream_words_counts_from_specified_source(spark, tmp_path, checkpoint):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("to be or not to be\n")
    options = json.dumps({"path": f"{tmp_path}/in"})
    cli.main(["stream-words", "text", options, f"{tmp_path}/counts", checkpoint])
    cli.main(["export", f"{tmp_path}/counts", "--output", f"{tmp_path}/out"])
    counts_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(counts_df) == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_stream_words_supports_console_sink(spark, tmp_path, checkpoint, capsys):
    (tmp_path / "a.txt").write_text("rare rare\n")
    options = json.dumps({"path": f"{tmp_path}/*.txt"})
    cli.main(["stream-words", "text", options, "console", checkpoint])
    assert "|rare|2" in capsys.readouterr().out


def test_socket_source_is_configured_without_connecting(spark):
    options = {"host": "lines.invalid", "port": "9999", "includeTimestamp": "true"}
    assert stream_lines(spark, "socket", options).columns == ["line", "sent_at"]
    with pytest.raises(Exception, match="port"):
        stream_lines(spark, "socket", {"host": "lines.invalid"})


def test_broker_options_are_passed_to_kafka_connector(spark, monkeypatch, folder):
    def fake_stream_kafka(_spark, _subscription, options):
        raise SystemExit(options)

    monkeypatch.setattr(cli, "stream_kafka", fake_stream_kafka)
    broker_args = [
        "--broker",
        "kafka.sasl.jaas.config=a=b",
        "--broker",
        "maxOffsetsPerTrigger=5",
    ]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                *broker_args,
                "topic-words",
                "kafka://b.invalid:1",
                "subscribe",
                '["t"]',
                folder,
            ]
        )
    assert exc_info.value.code == {
        "kafka.bootstrap.servers": "b.invalid:1",
        "kafka.sasl.jaas.config": "a=b",
        "maxOffsetsPerTrigger": "5",
    }


def test_supports_jdbc_chart_and_ledger_with_small_batches(spark, folder, checkpoint):
    database = session_database(spark)
    chart_table, opening_table, ledger_table = (
        f"t_{uuid.uuid4().hex}" for _ in range(3)
    )
    database.write_new(
        make_df(spark, CHART_SCHEMA, [make_account("1001")]),
        chart_table,
        DATABASE_TEXT_TYPES,
    )
    opening_df = make_df(
        spark, BALANCES_SCHEMA, [make_balance("1001", 202402, ending_debit_amount=1)]
    )
    database.write_new(opening_df, opening_table, DATABASE_TEXT_TYPES)
    records = make_records(posting("1001", 202403, debit_amount=5))
    inbox = Inbox(spark, f"{folder}/postings.parquet", RECORDS_SCHEMA).deliver(
        records, records
    )

    common_args = ["--database", f"url={database.url}", "--batch-bytes", "1"]
    store_args = [
        f"db:{chart_table}:subject_id",
        f"db:{ledger_table}",
        f"{folder}/rejects",
    ]
    cli.main([*common_args, "start-books", f"db:{opening_table}", f"db:{ledger_table}"])
    cli.main(
        [*common_args, "stage-two", str(inbox.path), *store_args, checkpoint, "202403"]
    )
    report_args = [
        f"db:{ledger_table}",
        f"db:{chart_table}",
        "202403",
        "--output",
        f"{folder}/report",
    ]
    cli.main([*common_args, "trial-balance", *report_args])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/report"), "debit_balance"
    ) == [(11,)]
    assert Path(checkpoint, "commits", "1").exists()


@pytest.mark.parametrize(
    "line",
    [
        "publish {voucher_items} {out} first",
        "rebuild {voucher_items} {subject_info} {out} {other} 202403",
        'stream-words parquet \'{{"path": "{text_messages}"}}\' {out} {other} --window 10',
        "topic-words {text_messages} subscribe '[\"alerts\"]' {out}",
        "filtered-words {text_messages} {out} {other} --stop-words the",
        "batch-sql {text_messages} 'SELECT count(*) AS n FROM words' {out} {other}",
        "session-updates {text_messages} {out} {other}",
        "archive {text_messages} {out} {other} --offsets {other}-offsets",
        "page-views error_rate {page_views} {out} {other} --lateness '1 hour'",
        "page-views visits {page_views} {out} {other}",
        "page-views known_users {page_views} {out} {other} --persons {person_lines}",
        'grep \'["{text_messages}", "{text_messages}"]\' the {out} {other} --interval 60',
        "statement {voucher_items} {subject_info} --output {out}",
        "access-log {access_log} --output {out}",
        "convert-persons {person_lines} {out} --infer-schema",
        "word-count {documents} --output {out}",
        "page-rank {page_links} --iterations 1 --output {out}",
        "closure {page_links} --output {out}",
        "kmeans {point_lines} 2 --stop-distance 10 --output {out}",
        "logistic {point_lines} --iterations 1 --output {out}",
        "als {movie_ratings} --factors 2 --iterations 1 --output {out}",
        "als {movie_ratings} --factors 2 --iterations 1 --recommendations 3 --output {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_job_writes_rows_to_output_path(spark, small_tables, tmp_path, line):
    table_paths = {path.stem: path for path in Path(small_tables).glob("*.parquet")}
    cli.main(
        shlex.split(
            line.format(out=tmp_path / "out", other=tmp_path / "other", **table_paths)
        )
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )
        > 0
    )
