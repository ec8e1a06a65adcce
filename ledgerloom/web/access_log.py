"""Parsing and aggregation of web server logs in the Combined Log Format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    regexp_replace,
    size,
    split,
    translate,
    try_to_timestamp,
    when,
)

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.text import parse_digits, full_match
from ledgerloom.functions.times import from_instant
from ledgerloom.plans.shaping import with_column_no_inline
from ledgerloom.sources.lines import read_lines

# The log line regex and the field names of its capture groups.
LINE_PATTERN = (
    r"([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "
    r'"(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)
FIELDS = [
    "ip",
    "identity",
    "user_name",
    "time",
    "request",
    "status",
    "bytes",
    "referer",
    "agent",
]
ANONYMOUS_USER = '"-"'

_TIME_PATTERN = r"\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?!0000)\d{4}(:\d\d){3}\s[+\-]\d{4}"


def parse_log(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a ``matched`` flag and typed fields, which are null if unmatched."""
    # Extract all groups in one match, joined by newlines, which cannot occur within a line.
    replacement = "\n".join(f"${number}" for number in range(1, len(FIELDS) + 1))
    groups = split(
        regexp_replace("line", rf"(?d)\A{LINE_PATTERN}\z", replacement), "\n"
    )
    matched = size("groups") == len(FIELDS)
    fields = {
        name: when(matched, get("groups", index)) for index, name in enumerate(FIELDS)
    }
    return with_column_no_inline(lines, "groups", groups).select(
        *lines.drop("line").columns,
        matched.eqNullSafe(True).alias("matched"),
        fields["ip"].alias("ip"),
        fields["user_name"].alias("user_name"),
        _parse_utc_time(fields["time"]).alias("requested_at"),
        fields["request"].alias("request"),
        fields["status"].try_cast("int").alias("status"),
        parse_digits(fields["bytes"], 12, "bigint").alias("bytes"),
        fields["referer"].alias("referer"),
        fields["agent"].alias("agent"),
    )


def roll_up(entries: DataFrame) -> DataFrame:
    """Sum hits and bytes per IP, user and request; anonymous and unmatched lines get null keys."""
    is_known_user = col("user_name") != ANONYMOUS_USER
    keys = (
        when(is_known_user, col(name)).alias(name)
        for name in ("ip", "user_name", "request")
    )
    return entries.groupBy(*keys).agg(
        count("*").alias("hits"), sum_or_zero("bytes").alias("total_bytes")
    )


def roll_up_log(spark: SparkSession, path: str) -> DataFrame:
    """Roll up the log at ``path``, either plain text files or a Parquet table of lines."""
    return roll_up(parse_log(read_lines(spark, path)))


def _parse_utc_time(text: Column) -> Column:
    normalized = translate(text, "\t\v\f", "   ")
    instant = try_to_timestamp(normalized, lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return when(full_match(text, _TIME_PATTERN), from_instant(instant))
