"""Resolve command-line addresses to tables, topics and streams."""

import json
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerloom.ledger.stores import database_balances, sharded_balances
from ledgerloom.session import build_session, get_settings_by_prefix
from ledgerloom.sources.jdbc import session_database
from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.sources.tables import is_parquet, stream_parquet
from ledgerloom.sources.topics import FolderTopic, KafkaTopic, Topic
from ledgerloom.sources.versioned import VersionedTable

BROKER_PREFIX = "spark.ledgerloom.broker."
BATCH_BYTES_SETTING = "spark.ledgerloom.maxBytesPerTrigger"
_DATABASE, _BROKER = "db:", "kafka://"


def table(address: str) -> DataFrame:
    """Read a Parquet path or ``db:TABLE``. Use ``db:TABLE:ID_COLUMN`` for a parallel JDBC read."""
    spark = build_session()
    if address.startswith(_DATABASE):
        return session_database(spark).read(*address.removeprefix(_DATABASE).split(":"))
    return spark.read.parquet(address)


def books(address: str) -> KeyedTable:
    """Open the balance table from a directory, ``db:TABLE`` or a local .json shard config."""
    spark = build_session()
    if address.startswith(_DATABASE):
        return database_balances(
            session_database(spark), address.removeprefix(_DATABASE)
        )
    if address.endswith(".json"):
        return sharded_balances(spark, json.loads(Path(address).read_text()))
    return VersionedTable(spark, address)


def topic(address: str) -> Topic:
    """Open a topic from a directory or ``kafka://SERVERS/NAME``."""
    base_address, _, name = address.rstrip("/").rpartition("/")
    if is_broker(base_address):
        return KafkaTopic(build_session(), name, broker_options(base_address))
    return FolderTopic(
        build_session(), address, name, bytes_per_batch=_max_bytes_per_trigger()
    )


def read_record_stream(address: str) -> DataFrame:
    """Read a topic or a .parquet table of records as a streaming DataFrame."""
    return read_file_stream(address) if is_parquet(address) else topic(address).stream()


def read_file_stream(path: str) -> DataFrame:
    """Read Parquet files as a streaming DataFrame."""
    return stream_parquet(
        build_session(), path, bytes_per_batch=_max_bytes_per_trigger()
    )


def is_broker(address: str) -> bool:
    return address.startswith(_BROKER)


def broker_options(address: str) -> dict[str, str]:
    """Merge user-supplied Kafka options with the bootstrap servers in ``kafka://SERVERS``."""
    user_options = get_settings_by_prefix(build_session(), BROKER_PREFIX)
    return {**user_options, "kafka.bootstrap.servers": address.removeprefix(_BROKER)}


def _max_bytes_per_trigger() -> int | None:
    return int(build_session().conf.get(BATCH_BYTES_SETTING, "0")) or None
