"""Command-line interface with one subcommand per job.

Each function in :data:`COMMANDS` is a subcommand. Its parameters without a default are
positional arguments, the others are options, and its docstring is the help text.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import addresses
from ledgerloom.corpus.counting import check_round_trip, count_words, read_corpus
from ledgerloom.graph.links import read_links
from ledgerloom.graph.ranking import rank_link_file
from ledgerloom.graph.reachability import reachable_pairs
from ledgerloom.learning.factorisation import factorise
from ledgerloom.learning.kmeans import cluster_point_file
from ledgerloom.learning.logistic import fit_point_file, weights_table
from ledgerloom.learning.recommendations import recommend
from ledgerloom.ledger import statements, streams
from ledgerloom.ledger.batch import rebuild_balances
from ledgerloom.ledger.bookkeeper import Month, calendar_month
from ledgerloom.ledger.stores import Quarantine, open_books
from ledgerloom.people.records import (
    convert_to_parquet,
    decode_persons,
    get_latest_per_id,
)
from ledgerloom.plans.lineage import materialize
from ledgerloom.session import build_session, session_settings
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.jdbc import SETTINGS_PREFIX
from ledgerloom.sources.lines import read_lines, stream_lines
from ledgerloom.sources.topics import Subscription, stream_kafka
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming import word_counts
from ledgerloom.streaming.offsets import (
    Archive,
    OffsetStore,
    start_archive,
    start_from_stored_offsets,
)
from ledgerloom.streaming.runner import run_until_stopped, shutdown_signal
from ledgerloom.streaming.sessions import (
    expire_sessions,
    with_processing_time,
    start_session_updates,
)
from ledgerloom.streaming.sinks import print_batches
from ledgerloom.streaming.windows import Windows
from ledgerloom.streaming.word_counts import (
    FilteredCounts,
    split_words,
    start_batch_sql,
    start_recoverable_count,
    start_running_count,
    start_sliding_count,
    start_topic_count,
)
from ledgerloom.vouchers.documents import publish_vouchers
from ledgerloom.web.access_log import roll_up_log
from ledgerloom.web.metrics import (
    start_metric,
    start_known_user_views,
    start_user_sessions,
)

QUERY_PACKAGES = "ledger vouchers accounts people web corpus streaming graph learning operators".split()
_ADDRESSES = """
A topic is a folder or kafka://SERVERS/NAME; to consume, it may also be a .parquet table.
A table is Parquet or db:TABLE[:ID_COLUMN]. Books are a folder, db:TABLE, or a local .json file of
shard settings. A stream's current period is yyyyMM, or `calendar` to follow the date. Streams
handle what has arrived and end, unless --every gives an interval; then they run until SIGTERM.
"""
_CONNECTION_OPTIONS = {
    "--database": "a JDBC property for db: addresses, such as url or user",
    "--broker": "a Kafka connector option, such as kafka.security.protocol or maxOffsetsPerTrigger",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    registry = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"ledgerloom.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry


def queries() -> None:
    """List the built-in queries."""
    for name, function in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(function)}")


def query(name: str, tables: str, output: str | None = None) -> None:
    """Run a built-in query against a directory of tables."""
    registry = discover_queries()
    if name not in registry:
        raise SystemExit(f"unknown query {name!r}; the command `queries` lists them")
    _write_or_show(registry[name](build_session(), tables), output)


def start_books(balances: str, books: str) -> None:
    """Initialize the books from a Parquet table of balance rows."""
    open_books(addresses.books(books), addresses.table(balances))


def publish(
    items: str,
    vouchers: str,
    delivery: str,
    company: int | None = None,
    codes: str | None = None,
) -> None:
    """Publish voucher lines to a topic; folder topic writes are idempotent per delivery name."""
    code_filter = codes.split(",") if codes else None
    lines = addresses.table(items)
    topic = addresses.topic(vouchers)
    publish_vouchers(lines, topic, Batch(delivery), company, code_filter)


def stage_one(
    vouchers: str,
    postings: str,
    quarantine: str,
    checkpoint: str,
    shift_years: int = 0,
    every: str | None = None,
) -> None:
    """Transform a topic of vouchers into a topic of postings."""
    stage_args = (
        addresses.read_record_stream(vouchers),
        addresses.topic(postings),
        _open_quarantine(quarantine),
    )
    _run_stream(streams.start_stage_one(*stage_args, checkpoint, shift_years, every))


def stage_two(
    postings: str,
    chart: str,
    books: str,
    quarantine: str,
    checkpoint: str,
    current_period: str,
    every: str | None = None,
) -> None:
    """Apply a topic of postings to the books, reloading the chart of accounts for each batch."""
    stores = (
        partial(addresses.table, chart),
        addresses.books(books),
        _open_quarantine(quarantine),
    )
    records = addresses.read_record_stream(postings)
    month = _parse_month(current_period)
    deduplicate = addresses.is_broker(postings)
    _run_stream(
        streams.start_stage_two(records, *stores, checkpoint, month, every, deduplicate)
    )


def ledger(
    vouchers: str,
    postings: str,
    chart: str,
    books: str,
    quarantine: str,
    checkpoint: str,
    current_period: str,
    every: str | None = None,
) -> None:
    """Run both stages, from a topic of vouchers to the books."""
    topics = addresses.read_record_stream(vouchers), addresses.topic(postings)
    stores = (
        partial(addresses.table, chart),
        addresses.books(books),
        _open_quarantine(quarantine),
    )
    with shutdown_signal() as stop:
        streams.run_ledger(
            *topics, *stores, checkpoint, _parse_month(current_period), every, stop
        )


def single_stage(
    vouchers: str,
    books: str,
    quarantine: str,
    unmatched: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Apply a topic of vouchers to the monthly debits and credits of existing balance rows only."""
    stores = addresses.books(books), _open_quarantine(quarantine), _log(unmatched)
    _run_stream(
        streams.start_single_stage(
            addresses.read_record_stream(vouchers), *stores, checkpoint, every
        )
    )


def rebuild(
    items: str, chart: str, books: str, unbooked: str, current_period: int
) -> None:
    """Recompute and overwrite the books in a directory from opening balances and voucher lines."""
    outputs = _open_versioned_table(books), _open_versioned_table(unbooked)
    rebuild_balances(
        addresses.table(items), addresses.table(chart), *outputs, current_period
    )


def statement(items: str, chart: str, output: str | None = None) -> None:
    """List every account's voucher lines in date order, with running totals."""
    _write_or_show(
        statements.account_statements(addresses.table(items), addresses.table(chart)),
        output,
    )


def trial_balance(
    books: str, chart: str, month: int, output: str | None = None
) -> None:
    """Compute each company's trial balance for a month, given as yyyyMM."""
    balances = addresses.books(books).read()
    _write_or_show(
        statements.trial_balance(balances, addresses.table(chart), month), output
    )


def export(table: str, output: str | None = None) -> None:
    """Show the books or another job-managed table, or export it as plain Parquet."""
    _write_or_show(addresses.books(table).read(), output)


def compact(table: str) -> None:
    """Compact a stopped job's table in key order and list its obsolete directories."""
    versioned_table = _open_versioned_table(table)
    versioned_table.compact()
    print(*versioned_table.retired_folders(), sep="\n")


def stream_words(
    source: str,
    options: str,
    counts: str,
    checkpoint: str,
    window: int | None = None,
    slide: int | None = None,
    every: str | None = None,
) -> None:
    """Count words from text, socket, kafka or parquet (JSON options) to a folder or `console`."""
    lines = stream_lines(build_session(), source, json.loads(options))
    if counts == "console":
        totals = word_counts.count_words(lines)
        if window is not None:
            totals = word_counts.count_words_by_window(lines, Windows(window, slide))
        _run_stream(print_batches(totals, checkpoint, every, "update"))
    elif window is None:
        _run_stream(
            start_running_count(lines, _open_versioned_table(counts), checkpoint, every)
        )
    else:
        _run_stream(
            start_sliding_count(
                lines, _open_versioned_table(counts), checkpoint, window, slide, every
            )
        )


def grep(
    topics: str,
    search: str,
    counts: str,
    checkpoint: str,
    interval: int = 10,
    every: str | None = None,
) -> None:
    """Union the topics in a JSON list and count lines containing a search string per interval."""
    sources = [
        _payload_as_line(addresses.read_record_stream(topic))
        for topic in json.loads(topics)
    ]
    sink_args = _open_versioned_table(counts), checkpoint
    _run_stream(
        word_counts.start_grep_count(sources, search, *sink_args, interval, every=every)
    )


def topic_words(
    source: str,
    kind: str,
    topics: str,
    counts: str,
    checkpoint: str | None = None,
    every: str | None = None,
) -> None:
    """Count words from kafka://SERVERS or a table, using assign, subscribe or pattern (as JSON)."""
    subscription = Subscription(kind, json.loads(topics))
    if addresses.is_broker(source):
        records = stream_kafka(
            build_session(), subscription, addresses.broker_options(source)
        )
    else:
        records = addresses.read_record_stream(source)
    _run_stream(
        start_topic_count(
            _payload_as_line(records),
            subscription,
            _open_versioned_table(counts),
            checkpoint,
            every,
        )
    )


def filtered_words(
    topic: str,
    output: str,
    checkpoint: str,
    stop_words: str = "a,b,c",
    every: str | None = None,
) -> None:
    """Append each batch's word counts, excluding stop words, and count the dropped words."""
    counts = FilteredCounts(build_session(), output)
    stop_word_list = stop_words.split(",")
    lines = _payload_as_line(addresses.read_record_stream(topic))
    _run_stream(
        start_recoverable_count(lines, counts, checkpoint, stop_word_list, every)
    )


def batch_sql(
    topic: str, statement: str, answers: str, checkpoint: str, every: str | None = None
) -> None:
    """Run a SQL statement against words(topic, word) for each batch and append the result."""
    lines = _payload_as_line(addresses.read_record_stream(topic))
    _run_stream(start_batch_sql(lines, statement, _log(answers), checkpoint, every))


def session_updates(
    topic: str, updates: str, checkpoint: str, gap: int = 10, every: str | None = None
) -> None:
    """Append incremental session updates per word, plus a final update when the input ends."""
    events = with_processing_time(
        split_words(_payload_as_line(addresses.read_record_stream(topic))), "arrived_at"
    )
    outputs = _open_versioned_table(f"{checkpoint}/open"), _log(updates)
    _run_stream(
        start_session_updates(
            events, "word", "arrived_at", *outputs, checkpoint, gap, every
        )
    )
    if every is None:
        expire_sessions(*outputs)


def archive(
    topic: str,
    folder: str,
    checkpoint: str,
    offsets: str | None = None,
    partitions: int | None = None,
    every: str | None = None,
) -> None:
    """Archive each topic record exactly once; --offsets resumes from a consumer group's offsets."""
    sink = Archive(build_session(), folder)
    if offsets is None:
        _run_stream(
            start_archive(addresses.read_record_stream(topic), sink, checkpoint, every)
        )
        return
    if not addresses.is_broker(topic):
        records = addresses.read_record_stream(topic)
    elif partitions:
        records = partial(addresses.topic(topic).stream_from, partitions=partitions)
    else:
        raise SystemExit("to seek in a Kafka topic, give its number of --partitions")
    offset_store = OffsetStore(build_session(), offsets)
    _run_stream(
        start_from_stored_offsets(records, offset_store, sink, checkpoint, every)
    )


def page_views(
    metric: str,
    records: str,
    table: str,
    checkpoint: str,
    lateness: str | None = None,
    persons: str | None = None,
    every: str | None = None,
) -> None:
    """Maintain a clickstream metric such as error_rate, visits or known_users (needs --persons)."""
    stream = addresses.read_file_stream(records)
    if metric == "known_users":
        if persons is None:
            raise SystemExit("known_users needs the JSON lines of --persons")
        people = decode_persons(read_lines(build_session(), persons, ordered=True))
        users = materialize(
            get_latest_per_id(people, "name").withColumnRenamed("id", "user_id")
        )
        _run_stream(
            start_known_user_views(stream, users, _log(table), checkpoint, every)
        )
    elif metric == "visits":
        _run_stream(
            start_user_sessions(
                stream,
                _open_versioned_table(table),
                checkpoint,
                lateness=lateness,
                every=every,
            )
        )
    else:
        _run_stream(
            start_metric(
                metric,
                stream,
                _open_versioned_table(table),
                checkpoint,
                lateness,
                every,
            )
        )


def access_log(log: str, output: str | None = None) -> None:
    """Roll up a web server access log."""
    _write_or_show(roll_up_log(build_session(), log), output)


def convert_persons(
    lines: str, table: str, overwrite: bool = False, infer_schema: bool = False
) -> None:
    """Convert person records from JSON Lines to a typed Parquet table."""
    convert_to_parquet(
        read_lines(build_session(), lines), table, overwrite, infer_schema
    )


def word_count(corpus: str, output: str | None = None) -> None:
    """Count the words in text files or a table of documents."""
    _write_or_show(count_words(read_corpus(build_session(), corpus)), output)


def check_storage(corpus: str, target: str) -> None:
    """Write a corpus to a new directory, read it back and compare the word counts."""
    check_round_trip(build_session(), corpus, target).show()


def page_rank(links: str, iterations: int = 10, output: str | None = None) -> None:
    """Run PageRank on a link file."""
    _write_or_show(rank_link_file(build_session(), links, iterations), output)


def closure(links: str, output: str | None = None) -> None:
    """Compute the transitive closure of a link graph."""
    _write_or_show(reachable_pairs(read_links(build_session(), links)), output)


def kmeans(
    points: str, k: int, stop_distance: float = 0.001, output: str | None = None
) -> None:
    """Run k-means clustering on a point file."""
    spark = build_session()
    _write_or_show(
        cluster_point_file(spark, points, k, stop_distance).as_table(spark), output
    )


def logistic(
    points: str,
    iterations: int = 5,
    start: str | None = None,
    output: str | None = None,
) -> None:
    """Fit logistic regression on a point file; --start takes initial weights as a JSON list."""
    spark = build_session()
    weights = fit_point_file(
        spark, points, iterations, json.loads(start) if start else None
    )
    _write_or_show(weights_table(spark, weights), output)


def als(
    ratings: str,
    factors: int = 10,
    iterations: int = 5,
    recommendations: int | None = None,
    output: str | None = None,
) -> None:
    """Fit ALS on a ratings table and optionally recommend each user's top unrated movies."""
    model = factorise(addresses.table(ratings), factors, iterations)
    _write_or_show(
        recommend(model, recommendations) if recommendations else model.factors(),
        output,
    )


COMMANDS = [
    *(queries, query),
    *(
        start_books,
        publish,
        stage_one,
        stage_two,
        ledger,
        single_stage,
        rebuild,
        export,
        compact,
    ),
    *(statement, trial_balance),
    *(
        stream_words,
        grep,
        topic_words,
        filtered_words,
        batch_sql,
        session_updates,
        archive,
    ),
    *(page_views, access_log, convert_persons, word_count, check_storage),
    *(page_rank, closure, kmeans, logistic, als),
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="ledgerloom", epilog=_ADDRESSES)
    for option, help_text in _CONNECTION_OPTIONS.items():
        parser.add_argument(
            option, action="append", default=[], metavar="NAME=VALUE", help=help_text
        )
    parser.add_argument(
        "--batch-bytes", type=int, help="the most bytes of files in one batch"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, epilog=_ADDRESSES
        )
        _add_arguments(subparser, command)
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    command = args.pop("command")
    settings = _extract_session_settings(args)
    with session_settings(build_session(), settings) if settings else nullcontext():
        command(**args)


def _extract_session_settings(values: dict) -> dict[str, str]:
    """Pop the global CLI options from ``values`` and return them as Spark session settings."""
    settings = {}
    for option, prefix in (
        ("database", SETTINGS_PREFIX),
        ("broker", addresses.BROKER_PREFIX),
    ):
        for name, _, value in (pair.partition("=") for pair in values.pop(option)):
            settings[prefix + name] = value
    if batch_bytes := values.pop("batch_bytes"):
        settings[addresses.BATCH_BYTES_SETTING] = str(batch_bytes)
    return settings


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=arg_type, default=parameter.default)


def _run_stream(stream: StreamingQuery) -> None:
    with shutdown_signal() as stop:
        run_until_stopped([stream], stop)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _parse_month(period: str) -> Month:
    return calendar_month if period == "calendar" else int(period)


def _open_versioned_table(path: str) -> VersionedTable:
    return VersionedTable(build_session(), path)


def _log(path: str) -> BatchLog:
    return BatchLog(build_session(), path)


def _open_quarantine(path: str) -> Quarantine:
    return Quarantine(build_session(), path)


def _payload_as_line(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("payload", "line")
