"""Relational database access over JDBC."""

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import get_settings_by_prefix

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.ledgerloom.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"


@dataclass(frozen=True)
class Database:
    """A JDBC database at ``url``, with credentials and JDBC options in ``properties``.

    Executors always read and write rows directly; ``connections`` caps concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 5000

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, in parallel if an integer ``partition_column`` is given."""
        reader = self.spark.read.format("jdbc").options(url=self.url, **self._options)
        if partition_column and (bounds := self.bounds(table, partition_column)):
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=bounds[0],
                upperBound=bounds[1],
                numPartitions=self.connections,
            )
        return reader.load(dbtable=table, fetchsize=self.rows_per_call)

    def write_new(
        self, df: DataFrame, table: str, column_types: Mapping[str, str]
    ) -> None:
        """Create a table and insert ``df`` in batches, with one transaction per task.

        Columns not in ``column_types`` use Spark's default type mapping for the database.
        """
        col_defs = [
            f"{name} {dtype}"
            for name, dtype in column_types.items()
            if name in df.columns
        ]
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.rows_per_call
        )
        if col_defs:
            writer = writer.option("createTableColumnTypes", ", ".join(col_defs))
        writer.jdbc(self.url, table, properties=self._options)

    def bounds(
        self, table: str, column: str, below: int | None = None
    ) -> tuple[int, int] | None:
        """Return an integer column's min and max, optionally only for values under ``below``."""
        with self.connect() as connection:
            quoted_col = connection.quote(column)
            source = (
                table if below is None else f"{table} WHERE {quoted_col} < {below:d}"
            )
            min_value, max_value = (
                connection.value(f"SELECT {fn}({quoted_col}) FROM {source}")
                for fn in ("MIN", "MAX")
            )
        return None if min_value is None else (int(min_value), int(max_value))

    @contextmanager
    def connect(self) -> Iterator["Connection"]:
        """Open a JDBC connection on the Spark driver for the duration of the block."""
        java = self.spark._jvm.java
        # DriverManager can only use a driver from --jars or --packages once Spark has wrapped it.
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        jdbc.DriverRegistry.register(self._options["driver"])
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        jdbc_connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield Connection(jdbc_connection)
        finally:
            jdbc_connection.close()

    @cached_property
    def _options(self) -> dict[str, str]:
        """The connection properties, with ``driver`` resolved from the classpath if not set."""
        if "driver" in self.properties:
            return dict(self.properties)
        jvm = self.spark._jvm
        loader = jvm.org.apache.spark.util.Utils.getContextOrSparkClassLoader()
        drivers = jvm.java.util.ServiceLoader.load(
            loader.loadClass("java.sql.Driver"), loader
        )
        for driver in drivers.iterator():
            if driver.acceptsURL(self.url):
                return {**self.properties, "driver": driver.getClass().getName()}
        raise ValueError(
            "no JDBC connector takes this address; add one with --jars or --packages"
        )


class Connection:
    """A JDBC connection for control statements, not for transferring table data."""

    def __init__(self, jdbc_connection):
        self._link = jdbc_connection
        self._quote_mark = (
            jdbc_connection.getMetaData().getIdentifierQuoteString().strip()
        )

    def quote(self, column: str) -> str:
        """Quote a column name the way Spark does when it creates a table."""
        quote_char = self._quote_mark
        return f"{quote_char}{column.replace(quote_char, quote_char * 2)}{quote_char}"

    def has_table(self, table: str) -> bool:
        metadata = self._link.getMetaData()
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        schema, _, name = stored_name.rpartition(".")
        result_set = metadata.getTables(
            self._link.getCatalog(), schema or None, name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    def value(self, query: str) -> str | None:
        """Execute a scalar query and return its result as a string."""
        statement = self._link.createStatement()
        try:
            result_set = statement.executeQuery(query)
            return result_set.getString(1) if result_set.next() else None
        finally:
            statement.close()

    def commit(self, *updates: str) -> None:
        """Execute the statements in a single transaction."""
        self._link.setAutoCommit(False)
        statement = self._link.createStatement()
        try:
            for update in updates:
                statement.executeUpdate(update)
            self._link.commit()
        except BaseException:
            self._link.rollback()
            raise
        finally:
            statement.close()
            self._link.setAutoCommit(True)


def session_database(spark: SparkSession) -> Database:
    """Return the database configured in ``spark.ledgerloom.jdbc.url``.

    Other settings under that prefix, such as ``user`` and ``password``, become connection
    properties. If no URL is set, this falls back to an in-memory Derby database (bundled with
    Spark). It is visible only to this process, so the fallback requires local mode.
    """
    properties = get_settings_by_prefix(spark, SETTINGS_PREFIX)
    if url := properties.pop("url", None):
        return Database(spark, url, properties)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    log.info("%s is not set; using a database inside this process", URL_SETTING)
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(spark, "jdbc:derby:memory:ledgerloom;create=true")
