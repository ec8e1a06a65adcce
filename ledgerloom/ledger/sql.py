"""Independent DuckDB reference queries that define the expected results for the ledger tests.

These use the naive approach that the library avoids: every posting is joined to every month it
affects.
"""

from ledgerloom.ledger.model import CURRENT, MEASURES, amounts, line_type, total_type
from ledgerloom.operators.renaming import camel_case

_KEY = "company_id, subject_code, account_period"
_ITEM_TYPES = {
    "voucherItemsId": "bigint",
    "voucherId": "bigint",
    "companyId": "bigint",
    "voucherAbstract": "varchar",
    "subjectId": "bigint",
    "subjectCode": "varchar",
    "subjectFullName": "varchar",
    "currencyCode": "varchar",
    "exchangeRate": "decimal(12,6)",
    "originalAmount": "decimal(16,2)",
    "subjectAmount": "decimal(16,2)",
    "voucherDirection": "int",
    "lendingDirection": "int",
    "saleUnitName": "varchar",
    "qty": "decimal(20,8)",
    "notaxActPrice": "decimal(20,8)",
    "subjectSort": "int",
}


def _format_columns(template: str, names: list[str]) -> str:
    return ", ".join(
        template.format(
            m=name, camel=camel_case(name), line=line_type(name), wide=total_type(name)
        )
        for name in names
    )


def _has_type_sql(document: str, field: str, sql_type: str) -> str:
    json_type = f"json_type({document}, '$.{field}')"
    text = f"({document} ->> '$.{field}')"
    if sql_type == "varchar":
        return f"{json_type} = 'VARCHAR'"
    if sql_type.startswith("decimal"):
        return (
            f"({json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND TRY_CAST({text} AS {sql_type}) = TRY_CAST({text} AS DECIMAL(38,18)))"
        )
    return f"({json_type} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text} AS {sql_type}) IS NOT NULL)"


def _null_or_has_types_sql(document: str, field_types: dict[str, str]) -> str:
    return " AND ".join(
        f"(({document} ->> '$.{field}') IS NULL OR {_has_type_sql(document, field, sql_type)})"
        for field, sql_type in field_types.items()
    )


def _validation_sql(table: str, has_valid_fields: str) -> str:
    return f"""
        SELECT *, CASE
            WHEN payload IS NULL THEN 'null_payload'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN regexp_full_match(doc ->> '$.accountPeriod', '20\\d\\d(0[1-9]|1[0-2])(\\d\\d)?')
                 IS NOT TRUE THEN 'bad_period'
            WHEN ({has_valid_fields}) IS NOT TRUE THEN 'bad_field' END AS reason,
            TRY_CAST(doc ->> '$.companyId' AS BIGINT) AS company_id,
            TRY_CAST(left(doc ->> '$.accountPeriod', 6) AS INT) AS account_period
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {table})"""


_VALIDATED_POSTINGS = _validation_sql(
    "posting_messages",
    f"""{_has_type_sql("doc", "companyId", "bigint")} AND {_has_type_sql("doc", "subjectCode", "varchar")}
        AND {_null_or_has_types_sql("doc", {camel_case(m): line_type(m) for m in CURRENT})}""",
)
_VALIDATED_VOUCHERS = _validation_sql(
    "voucher_messages",
    f"""{_has_type_sql("doc", "companyId", "bigint")} AND {_has_type_sql("doc", "voucherId", "bigint")}
        AND json_type(doc, '$.items') = 'ARRAY'
        AND len(list_filter(json_extract(doc, '$.items[*]'), lambda item: (
            json_type(item) = 'OBJECT' AND {_null_or_has_types_sql("item", _ITEM_TYPES)}
            AND ({_null_or_has_types_sql("item", {"voucherTime": "bigint"})}
                 OR {_has_type_sql("item", "voucherTime", "varchar")})) IS NOT TRUE)) = 0""",
)

WELL_FORMED_VOUCHERS = f"""
    SELECT *, TRY_CAST(doc ->> '$.voucherId' AS BIGINT) AS voucher_id,
           json_extract(doc, '$.items[*]') AS items
    FROM ({_VALIDATED_VOUCHERS}) WHERE reason IS NULL"""

VOUCHER_LINES = f"""
    SELECT *, item ->> '$.subjectCode' AS subject_code,
           (item ->> '$.lendingDirection')::INT AS lending_direction,
           (item ->> '$.subjectAmount')::DECIMAL(16,2) AS subject_amount,
           (item ->> '$.qty')::DECIMAL(20,8) AS qty,
           bool_or((item ->> '$.subjectFullName') IS NOT DISTINCT FROM '本年利润')
               OVER (PARTITION BY partition_no, record_offset) AS is_carry
    FROM (SELECT partition_no, record_offset, voucher_id, company_id, account_period,
                 unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
          FROM ({WELL_FORMED_VOUCHERS}))"""

_TABLE_LINES = """
    SELECT *, strftime(voucher_time, '%Y%m')::INT AS account_period,
           bool_or(subject_full_name IS NOT DISTINCT FROM '本年利润')
               OVER (PARTITION BY voucher_id) AS is_carry
    FROM voucher_items"""

_DEBIT_CREDIT_COLUMNS = ", ".join(
    f"""coalesce(CASE WHEN lending_direction = {direction} THEN subject_amount END, 0)
            ::DECIMAL(16,2) AS current_{side}_amount,
        coalesce(CASE WHEN lending_direction = {direction} THEN qty END, 0)
            ::DECIMAL(20,8) AS current_{side}_qty,
        coalesce(CASE WHEN lending_direction = {direction} AND NOT is_carry
                      THEN subject_amount END, 0)::DECIMAL(16,2) AS current_{side}_nocarry_amount"""
    for side, direction in (("debit", 1), ("credit", 2))
)


def _postings_sql(lines: str) -> str:
    return f"""
        SELECT * REPLACE (left(subject_code, width) AS subject_code), {_DEBIT_CREDIT_COLUMNS}
        FROM (SELECT *, unnest(range(4, length(subject_code) + 1, 4)) AS width FROM ({lines}))"""


PENDING_POSTINGS = f"""
    SELECT company_id, doc ->> '$.subjectCode' AS subject_code, account_period,
           {_format_columns("coalesce(TRY_CAST(doc ->> '$.{camel}' AS {line}), 0) AS {m}", CURRENT)}
    FROM ({_VALIDATED_POSTINGS}) WHERE reason IS NULL"""


def _monthly_totals_sql(postings: str) -> str:
    return f"""
        SELECT {_KEY}, count(*) AS postings, {_format_columns("sum({m})::{wide} AS {m}", CURRENT)}
        FROM ({postings}) GROUP BY ALL"""


def _month_range_sql(first: str, last: int = 202403) -> str:
    start, end = (
        f"make_date({period} // 100, {period} % 100, 1)" for period in (first, last)
    )
    series = f"generate_series({start}, {end}, INTERVAL 1 MONTH)"
    return f"strftime(unnest({series}), '%Y%m')::INT AS account_period"


def _delta_sql(measure: str) -> str:
    prefix, name = measure.split("_", 1)
    period_filter = {
        "initial": "p.account_period < m.account_period",
        "current": "p.account_period = m.account_period",
        "ending": "p.account_period <= m.account_period",
        "year": "p.account_period BETWEEN m.account_period // 100 * 100 AND m.account_period",
    }[prefix]
    qty_expr = "if(current_debit_qty > 0, current_debit_qty, current_credit_qty)"
    value = qty_expr if name == "qty" else f"current_{name}"
    return f"coalesce(sum({value}) FILTER ({period_filter}), 0)::{total_type(measure)} AS {measure}"


def _gap_fill_sql(measure: str) -> str:
    prefix, name = measure.split("_", 1)
    side_condition = {"debit": "= 1", "credit": "<> 1"}.get(
        name.split("_")[0], "IS NOT NULL"
    )
    opening_column = "c.initial_qty" if name.endswith("qty") else "c.initial_amount"
    opening = (
        f"CASE WHEN c.lending_direction {side_condition} THEN {opening_column} END"
    )
    if prefix == "current":
        opening = carried_forward = "0"
    elif prefix == "year":
        carried_forward = (
            f"if(b.account_period // 100 = m.account_period // 100, b.{measure}, 0)"
        )
    else:
        carried_forward = f"b.ending_{name}"
    return f"""coalesce(CASE WHEN b.account_period = m.account_period THEN b.{measure}
                             WHEN b.account_period IS NULL THEN {opening}
                             ELSE {carried_forward} END, 0)::{line_type(measure)} AS {measure}"""


_DELTAS = f"""
    SELECT company_id, subject_code, m.account_period, {", ".join(map(_delta_sql, MEASURES))}
    FROM months m JOIN counted p USING (company_id, subject_code) GROUP BY ALL"""


def booking_cte(
    postings: str, stored: str = "subject_balances", period: int = 202403
) -> str:
    """Build a WITH clause whose final CTE, ``booked``, is the full balance table after booking."""
    return f"""
    WITH stored AS (SELECT * FROM {stored}),
    counted AS (
        SELECT * FROM ({postings}) SEMI JOIN subject_info USING (company_id, subject_code)
        WHERE account_period <= {period}),
    starts AS (
        SELECT company_id, subject_code, min(account_period) AS first_period
        FROM (SELECT {_KEY} FROM counted UNION ALL SELECT {_KEY} FROM stored)
        SEMI JOIN counted USING (company_id, subject_code) GROUP BY ALL),
    months AS (SELECT company_id, subject_code, {_month_range_sql("first_period", period)} FROM starts),
    filled AS (
        SELECT m.*, c.subject_id, b.account_period AS source_period,
               if(b.account_period = m.account_period, b.shard_no, c.shard_no) AS shard_no,
               {", ".join(map(_gap_fill_sql, MEASURES))}
        FROM months m
        JOIN subject_info c ON (c.company_id, c.subject_code) = (m.company_id, m.subject_code)
        ASOF LEFT JOIN stored b ON b.company_id = m.company_id
            AND b.subject_code = m.subject_code AND b.account_period <= m.account_period),
    booked AS (
        SELECT shard_no, {_KEY}, {_format_columns("(f.{m} + d.{m})::{wide} AS {m}", MEASURES)}
        FROM filled f JOIN ({_DELTAS}) d USING ({_KEY})
        UNION ALL
        SELECT shard_no, {_KEY}, {_format_columns("coalesce({m}, 0)::{wide}", MEASURES)}
        FROM stored ANTI JOIN filled USING ({_KEY}))"""


_ADDITIVE_MERGE_TEMPLATE = "(coalesce(b.{m}, 0) + coalesce(p.{m}, 0))::{wide} AS {m}"

LEDGER_SPLIT_DEBIT_CREDIT = f"""
    SELECT voucher_items_id, voucher_id, company_id, subject_code, is_carry, {_DEBIT_CREDIT_COLUMNS}
    FROM ({_TABLE_LINES})"""

LEDGER_MONTHLY_POSTINGS = f"""
    SELECT * RENAME (postings AS line_count) FROM ({_monthly_totals_sql(_postings_sql(_TABLE_LINES))})"""

MESSAGE_VALIDATION = f"""
    SELECT 'voucher' AS kind, partition_no, record_offset, reason, payload
    FROM ({_VALIDATED_VOUCHERS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'posting', partition_no, record_offset, reason, payload
    FROM ({_VALIDATED_POSTINGS}) WHERE reason IS NOT NULL"""

LEDGER_MATCH_COVERAGE = f"""
    SELECT * EXCLUDE (postings) FROM ({_monthly_totals_sql(PENDING_POSTINGS)})
    LEFT JOIN (SELECT company_id, subject_code, min(account_period) AS period_start,
                      max(account_period) AS period_end
               FROM subject_balances GROUP BY ALL) USING (company_id, subject_code)"""

BALANCES_OF_POSTED_ACCOUNTS = f"""
    SELECT sequence_id, {_KEY}, ending_debit_amount, ending_credit_amount
    FROM subject_balances SEMI JOIN ({PENDING_POSTINGS}) USING (company_id, subject_code)"""

LEDGER_UNAPPLIED_POSTINGS = f"""
    SELECT {_KEY}, if(subject_id IS NULL, 'unknown_account', 'future_period') AS reason, postings,
           current_debit_amount AS debit_amount, current_credit_amount AS credit_amount
    FROM ({_monthly_totals_sql(PENDING_POSTINGS)}) LEFT JOIN subject_info USING (company_id, subject_code)
    WHERE subject_id IS NULL OR account_period > 202403"""

LEDGER_GAP_HEAD = f"""{booking_cte(PENDING_POSTINGS)}
    SELECT {_KEY}, subject_id, {", ".join(MEASURES)} FROM filled WHERE source_period IS NULL"""

LEDGER_GAP_TAIL = f"""{booking_cte(PENDING_POSTINGS)}
    SELECT {_KEY}, source_period, {", ".join(MEASURES)}
    FROM filled WHERE source_period < account_period"""

LEDGER_PROPAGATE_DELTAS = f"""
    WITH counted AS (SELECT * FROM ({PENDING_POSTINGS}) WHERE account_period <= 202403),
    months AS (
        SELECT company_id, subject_code, {_month_range_sql("first_period")}
        FROM (SELECT company_id, subject_code, min(account_period) AS first_period
              FROM counted GROUP BY ALL))
    {_DELTAS}"""

LEDGER_DRY_RUN = f"""{booking_cte(PENDING_POSTINGS)}
    SELECT company_id, subject_code, postings, first_period,
           count(*) FILTER (source_period IS NULL) AS head_rows,
           count(*) FILTER (source_period < account_period AND account_period < last_stored)
               AS inner_rows,
           count(*) FILTER (account_period > last_stored) AS tail_rows,
           count(*) FILTER (source_period = account_period AND account_period >= first_period)
               AS updated_rows
    FROM filled
    JOIN (SELECT company_id, subject_code, count(*) AS postings, min(account_period) AS first_period
          FROM counted GROUP BY ALL) USING (company_id, subject_code)
    LEFT JOIN (SELECT company_id, subject_code, max(account_period) AS last_stored
               FROM stored GROUP BY ALL) USING (company_id, subject_code)
    GROUP BY ALL"""

LEDGER_ADDITIVE_UPSERT = f"""
    SELECT {_KEY}, {_format_columns(_ADDITIVE_MERGE_TEMPLATE, CURRENT)},
           CASE WHEN sequence_id IS NULL THEN 'inserted' WHEN postings IS NULL THEN 'kept'
                ELSE 'updated' END AS change
    FROM subject_balances b FULL JOIN ({_monthly_totals_sql(PENDING_POSTINGS)}) p USING ({_KEY})"""

DATABASE_BALANCE_UPDATE = f"""
    SELECT sequence_id, {_KEY}, {_format_columns(_ADDITIVE_MERGE_TEMPLATE, CURRENT)}
    FROM subject_balances b LEFT JOIN ({_monthly_totals_sql(PENDING_POSTINGS)}) p USING ({_KEY})"""

LEDGER_REBUILD_BALANCES = f"""
    {booking_cte(_postings_sql(_TABLE_LINES), stored="subject_balances WHERE sequence_id IS NULL")}
    SELECT {_KEY}, {", ".join(amounts("initial", "current", "ending", "year"))} FROM booked"""

LEDGER_STAGE_ONE_STREAM = f"""
    SELECT partition_no, record_offset, item_no, {_KEY},
           company_id || '|' || subject_code AS record_key, {", ".join(CURRENT)}
    FROM ({_postings_sql(VOUCHER_LINES)})"""

LEDGER_STAGE_TWO_STREAM = (
    f"{booking_cte(PENDING_POSTINGS)} SELECT * EXCLUDE (shard_no) FROM booked"
)

LEDGER_SHARDED_STREAM = f"""{booking_cte(PENDING_POSTINGS)}
    SELECT shard_no, {_KEY}, {", ".join(amounts("current", "ending"))} FROM booked"""

LEDGER_SINGLE_STAGE_STREAM = f"""
    SELECT sequence_id, {_KEY}, {_format_columns(_ADDITIVE_MERGE_TEMPLATE, CURRENT)}
    FROM subject_balances b
    LEFT JOIN (
        SELECT * REPLACE (0 AS current_debit_nocarry_amount, 0 AS current_credit_nocarry_amount)
        FROM ({_monthly_totals_sql(_postings_sql(VOUCHER_LINES))})) p USING ({_KEY})"""

LEDGER_END_TO_END_STREAM = f"""{booking_cte(_postings_sql(VOUCHER_LINES))}
    SELECT {_KEY}, {", ".join(amounts("initial", "current", "ending"))} FROM booked"""

_PUBLISHED_LINES = f"""
    SELECT * REPLACE (first(company_id) OVER voucher AS company_id,
                      first(account_period) OVER voucher AS account_period)
    FROM ({_TABLE_LINES})
    WINDOW voucher AS (PARTITION BY voucher_id ORDER BY subject_sort NULLS LAST, voucher_items_id)
"""

DATABASE_VOUCHER_BOOKING = f"""
    {booking_cte(f"{_postings_sql(_PUBLISHED_LINES)} WHERE account_period >= 200001")}
    SELECT {_KEY}, {", ".join(amounts("current", "ending"))} FROM booked"""

LEDGER_ACCOUNT_STATEMENT = f"""
    SELECT company_id, subject_code, row_number() OVER so_far AS entry_no,
           voucher_items_id, voucher_id, voucher_time,
           current_debit_amount AS debit_amount, current_credit_amount AS credit_amount,
           (coalesce(if(c.lending_direction = 1, initial_amount, 0), 0)
               + sum(current_debit_amount) OVER so_far)::DECIMAL(26,2) AS running_debit_amount,
           (coalesce(if(c.lending_direction = 1, 0, initial_amount), 0)
               + sum(current_credit_amount) OVER so_far)::DECIMAL(26,2) AS running_credit_amount
    FROM ({_postings_sql(_TABLE_LINES)}) JOIN subject_info c USING (company_id, subject_code)
    WINDOW so_far AS (PARTITION BY company_id, subject_code
                      ORDER BY voucher_time, voucher_id, subject_sort NULLS LAST, voucher_items_id)
"""

LEDGER_TRIAL_BALANCE = """
    WITH accounts AS (
        SELECT company_id, subject_code FROM subject_info
        UNION SELECT company_id, subject_code FROM subject_balances),
    sources AS (
        SELECT * FROM subject_balances WHERE account_period <= 202403
        QUALIFY account_period = max(account_period) OVER (PARTITION BY company_id, subject_code)),
    nets AS (
        SELECT company_id, subject_code, account_period AS source_period,
               coalesce(if(account_period = 202403, s.current_debit_amount, 0), 0)
                   ::DECIMAL(26,2) AS current_debit_amount,
               coalesce(if(account_period = 202403, s.current_credit_amount, 0), 0)
                   ::DECIMAL(26,2) AS current_credit_amount,
               if(account_period IS NULL,
                  coalesce(initial_amount, 0) * if(c.lending_direction = 1, 1, -1),
                  coalesce(ending_debit_amount, 0) - coalesce(ending_credit_amount, 0)) AS net
        FROM accounts LEFT JOIN sources s USING (company_id, subject_code)
        LEFT JOIN subject_info c USING (company_id, subject_code))
    SELECT * EXCLUDE (net), greatest(net, 0)::DECIMAL(26,2) AS debit_balance,
           greatest(-net, 0)::DECIMAL(26,2) AS credit_balance,
           (sum(if(length(subject_code) = 4, net, 0)) OVER (PARTITION BY company_id))
               ::DECIMAL(26,2) AS company_difference
    FROM nets"""

LEDGER_UNBALANCED_VOUCHERS = """
    SELECT voucher_id, count(*) AS line_count,
           sum(if(voucher_direction = 1, coalesce(subject_amount, 0), 0))
               ::DECIMAL(26,2) AS debit_amount,
           sum(if(voucher_direction = 2, coalesce(subject_amount, 0), 0))
               ::DECIMAL(26,2) AS credit_amount,
           (debit_amount - credit_amount)::DECIMAL(26,2) AS difference
    FROM voucher_items GROUP BY voucher_id HAVING difference <> 0"""

LEDGER_CONTINUITY_BREAKS = " UNION ALL ".join(f"""
    SELECT b.company_id, b.subject_code, b.account_period, '{side}' AS side,
           if(e.account_period IS NULL, 0, coalesce(b.initial_{side}_amount, 0)
               - coalesce(e.ending_{side}_amount, 0))::DECIMAL(26,2) AS opening_gap,
           (coalesce(b.ending_{side}_amount, 0) - coalesce(b.initial_{side}_amount, 0)
               - coalesce(b.current_{side}_amount, 0))::DECIMAL(26,2) AS closing_gap
    FROM subject_balances b
    ASOF LEFT JOIN subject_balances e ON e.company_id = b.company_id
        AND e.subject_code = b.subject_code AND e.account_period < b.account_period
    WHERE opening_gap <> 0 OR closing_gap <> 0""" for side in ("debit", "credit"))

LEDGER_HIERARCHY_DIFFERENCES = f"""
    SELECT {_KEY}, sequence_id IS NOT NULL AS has_row, children,
           (coalesce(current_debit_amount, 0) - coalesce(debits, 0))
               ::DECIMAL(26,2) AS debit_difference,
           (coalesce(current_credit_amount, 0) - coalesce(credits, 0))
               ::DECIMAL(26,2) AS credit_difference
    FROM (SELECT company_id, left(subject_code, -4) AS subject_code, account_period,
                 count(*) AS children, sum(current_debit_amount) AS debits,
                 sum(current_credit_amount) AS credits
          FROM subject_balances b WHERE length(b.subject_code) >= 8 GROUP BY 1, 2, 3)
    LEFT JOIN subject_balances USING ({_KEY})
    WHERE debit_difference <> 0 OR credit_difference <> 0"""
