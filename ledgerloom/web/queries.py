"""Entry points that run the web traffic jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.people.records import decode_persons, get_latest_per_id
from ledgerloom.plans.lineage import materialize
from ledgerloom.sources.tables import read_table, stream_table, table_path
from ledgerloom.streaming.sinks import create_scratch_log, create_scratch_table
from ledgerloom.web.access_log import parse_log, roll_up_log
from ledgerloom.web.metrics import (
    start_metric,
    start_known_user_views,
    start_user_sessions,
)
from ledgerloom.web.page_views import parse_page_views


def access_log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each log line into typed columns, flagging whether it matches the format."""
    return parse_log(read_table(spark, sf_dir, "access_log"))


def access_log_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum hits and bytes per IP address, user and request."""
    return roll_up_log(spark, table_path(sf_dir, "access_log"))


def page_view_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each click record into typed fields and a normalized line."""
    return parse_page_views(read_table(spark, sf_dir, "page_views"))


def page_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views per page in 1-second tumbling windows."""
    return _run_metric(spark, sf_dir, "counts")


def page_view_sliding_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views per page in 10-second windows that slide every 2 seconds."""
    return _run_metric(spark, sf_dir, "sliding_counts")


def page_view_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the error rate per zip code in 30-second sliding windows, flagged above 5%."""
    return _run_metric(spark, sf_dir, "error_rate")


def page_view_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact distinct user count in 15-second windows that slide every 2 seconds."""
    return _run_metric(spark, sf_dir, "active_users")


def page_view_active_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the active user count, keeping one small HyperLogLog sketch per window as state."""
    return _run_metric(spark, sf_dir, "active_users_approx")


def page_view_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's page views with a 10-second inactivity gap."""
    table, checkpoint = create_scratch_table(spark, "visits")
    start_user_sessions(
        stream_table(spark, sf_dir, "page_views"), table, checkpoint
    ).awaitTermination()
    return table.read()


def page_view_known_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every view by a registered user, with the name from that user's latest record."""
    persons = decode_persons(read_table(spark, sf_dir, "person_lines"))
    users = materialize(
        get_latest_per_id(persons, "name").withColumnRenamed("id", "user_id")
    )
    output_log, checkpoint = create_scratch_log(spark, "sightings")
    records = stream_table(spark, sf_dir, "page_views")
    start_known_user_views(records, users, output_log, checkpoint).awaitTermination()
    return output_log.read().drop("stream", "batch_no")


def _run_metric(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    table, checkpoint = create_scratch_table(spark, "page-views")
    records = stream_table(spark, sf_dir, "page_views")
    start_metric(name, records, table, checkpoint).awaitTermination()
    return table.read()
