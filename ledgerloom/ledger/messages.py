"""Encode and decode the ledger's two JSON message types: vouchers and postings.

Decoding keeps every record and adds ``reason``: null for a valid message, otherwise the
first of ``null_payload``, ``not_object``, ``bad_period`` and ``bad_field`` that applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    create_map,
    expr,
    isnull,
    lit,
    map_concat,
    posexplode,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.text import full_match
from ledgerloom.functions.times import epoch_ms_to_date
from ledgerloom.ledger.model import (
    BOOKS_UTC_OFFSET,
    CARRY_OVER_NAME,
    CURRENT,
    PERIOD,
    line_type,
)
from ledgerloom.operators.json_records import decode_json, prepare_json_value
from ledgerloom.operators.renaming import camel_case
from ledgerloom.plans.shaping import ensure_parallelism

# Periods and dates are variants because producers send them as either numbers or strings.
VOUCHER_SCHEMA = """
    voucherId bigint, companyId bigint, accountPeriod variant,
    items array<struct<
        voucherItemsId bigint, voucherId bigint, companyId bigint, voucherTime variant,
        voucherAbstract string, subjectId bigint, subjectCode string, subjectFullName string,
        currencyCode string, exchangeRate decimal(12,6), originalAmount decimal(16,2),
        subjectAmount decimal(16,2), voucherDirection int, lendingDirection int,
        saleUnitName string, qty decimal(20,8), notaxActPrice decimal(20,8), subjectSort int
    >>
"""
POSTING_SCHEMA = (
    "companyId bigint, accountPeriod variant, subjectCode string, "
    + ", ".join(f"{camel_case(measure)} {line_type(measure)}" for measure in CURRENT)
)

# yyyyMM or yyyyMMdd in the years 2000 to 2099; the day is not validated.
_VALID_PERIOD = r"\A(20\d\d(?:0[1-9]|1[0-2]))(?:\d\d)?\z"
# Headers that identify a posting message's source voucher item, with their SQL types.
ORIGIN_TYPES = {"partition_no": "int", "record_offset": "bigint", "item_no": "int"}
SENDER = "sender"


def decode_vouchers(records: DataFrame) -> DataFrame:
    """Add ``voucher_id``, ``company_id``, ``account_period``, ``items`` and ``reason``."""
    has_required_fields = expr("""
        fields.voucherId IS NOT NULL AND fields.companyId IS NOT NULL
        AND fields.items IS NOT NULL
        AND forall(fields.items, item -> item IS NOT NULL AND (item.voucherTime IS NULL
            OR schema_of_variant(item.voucherTime) IN ('BIGINT', 'STRING', 'VOID')))
    """)
    columns = ["voucher_id", "company_id", "items"]
    return _decode(records, VOUCHER_SCHEMA, has_required_fields, columns)


def decode_postings(records: DataFrame) -> DataFrame:
    """Add the account key, ``account_period``, the six current measures and ``reason``."""
    has_required_fields = expr(
        "fields.companyId IS NOT NULL AND fields.subjectCode IS NOT NULL"
    )
    columns = ["company_id", "subject_code", *CURRENT]
    return _decode(records, POSTING_SCHEMA, has_required_fields, columns)


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return messages.filter("reason IS NULL").drop("reason")


def filter_rejected(messages: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return messages.filter("reason IS NOT NULL")


def explode_voucher_lines(vouchers: DataFrame) -> DataFrame:
    """Explode accepted vouchers into one row per item, using the header's id, company and period.

    ``item_no`` is 1-based; ``is_carry`` flags all items of a carry-over voucher.
    """
    is_carry = array_contains("items.subjectFullName", CARRY_OVER_NAME).eqNullSafe(True)
    header_columns = [
        "partition_no",
        "record_offset",
        "voucher_id",
        "company_id",
        PERIOD,
    ]
    items = vouchers.select(
        *header_columns, is_carry.alias("is_carry"), "items"
    ).select(*header_columns, "is_carry", posexplode("items").alias("place", "item"))
    return items.withColumn(
        "voucher_time", _parse_voucher_date(col("item.voucherTime"))
    ).selectExpr(
        *header_columns,
        "place + 1 AS item_no",
        "is_carry",
        "item.voucherItemsId AS voucher_items_id",
        "voucher_time",
        "item.voucherAbstract AS voucher_abstract",
        "item.subjectCode AS subject_code",
        "item.subjectFullName AS subject_full_name",
        "item.lendingDirection AS lending_direction",
        "item.subjectAmount AS subject_amount",
        "item.qty AS qty",
    )


def encode_postings(postings: DataFrame, sender: str | None = None) -> DataFrame:
    """Encode postings as messages keyed by account, with the source voucher item in the headers.

    The key separator keeps company 1 with code 1001 from colliding with company 11 with code 001.
    ``sender`` identifies the job, since two jobs may read vouchers at the same offsets.
    """
    fields = ["company_id", PERIOD, "subject_code", *CURRENT]
    payload = struct(
        *(prepare_json_value(postings, name).alias(camel_case(name)) for name in fields)
    )
    origin_entries = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in ORIGIN_TYPES
    )
    headers = expr(f"map({origin_entries})")
    if sender:
        headers = map_concat(headers, create_map(lit(SENDER), lit(sender)))
    return postings.select(
        concat_ws("|", "company_id", "subject_code").alias("record_key"),
        to_json(payload).alias("payload"),
        headers.alias("headers"),
    )


def posting_origin() -> list[Column]:
    """Extract the source voucher item's partition, offset and item number from the headers."""
    headers = col("headers")
    return [
        headers[name].try_cast(sql_type).alias(name)
        for name, sql_type in ORIGIN_TYPES.items()
    ]


def _decode(
    records: DataFrame, schema: str, has_required_fields: Column, columns: list[str]
) -> DataFrame:
    reason = (
        when(isnull("payload"), "null_payload")
        .when(isnull("fields"), "not_object")
        .when(isnull(PERIOD), "bad_period")
        .when(~(col("all_fit") & has_required_fields), "bad_field")
    )
    return (
        decode_json(ensure_parallelism(records), "payload", StructType.fromDDL(schema))
        .withColumn(PERIOD, _parse_account_period(col("fields.accountPeriod")))
        .withColumn("reason", reason)
        .selectExpr("*", *(f"fields.{camel_case(name)} AS {name}" for name in columns))
        .drop("fields", "all_fit")
    )


def _parse_account_period(raw_value: Column) -> Column:
    period = regexp_extract(raw_value.try_cast("string"), _VALID_PERIOD, 1).try_cast(
        "int"
    )
    return when(schema_of_variant(raw_value).isin("BIGINT", "STRING"), period)


def _parse_voucher_date(raw_value: Column) -> Column:
    value_type = schema_of_variant(raw_value)
    text = raw_value.try_cast("string")
    date_from_epoch = epoch_ms_to_date(raw_value.try_cast("bigint"), BOOKS_UTC_OFFSET)
    is_iso_date = full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(value_type == "BIGINT", date_from_epoch).when(
        is_iso_date, text.try_cast("date")
    )
