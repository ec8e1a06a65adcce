"""Independent DuckDB SQL reference implementations of the voucher queries, used by the tests."""

from ledgerloom.ledger.sql import VOUCHER_LINES, WELL_FORMED_VOUCHERS

VOUCHER_DECODE_ITEMS = f"""
    SELECT partition_no, record_offset, item_no, voucher_id, company_id, account_period,
           (item ->> '$.voucherItemsId')::BIGINT AS voucher_items_id,
           CASE WHEN json_type(item, '$.voucherTime') IN ('BIGINT', 'UBIGINT')
                THEN (epoch_ms((item ->> '$.voucherTime')::BIGINT) + INTERVAL 8 HOUR)::DATE
                WHEN regexp_full_match(item ->> '$.voucherTime', '\\d\\d\\d\\d-\\d\\d-\\d\\d')
                THEN TRY_CAST(item ->> '$.voucherTime' AS DATE) END AS voucher_time,
           item ->> '$.voucherAbstract' AS voucher_abstract, subject_code,
           item ->> '$.subjectFullName' AS subject_full_name, lending_direction, subject_amount, qty
    FROM ({VOUCHER_LINES})"""

_MERGED_ITEMS = """
    count(*) AS voucher_count,
    flatten(list(list_transform(items, lambda item: {
        'voucher_items_id': (item ->> '$.voucherItemsId')::BIGINT,
        'subject_code': item ->> '$.subjectCode',
        'subject_amount': (item ->> '$.subjectAmount')::DECIMAL(16,2)
    }) ORDER BY partition_no, record_offset)) AS items"""

LEDGER_MERGE_VOUCHERS = f"""
    SELECT company_id, account_period, {_MERGED_ITEMS}
    FROM ({WELL_FORMED_VOUCHERS}) GROUP BY 1, 2"""

LEDGER_MERGE_VOUCHERS_PAGED = f"""
    WITH begun AS (
        SELECT company_id, account_period,
               greatest(sum(len(items)) OVER so_far - greatest(len(items), 1), 0) // 1000 AS page_no
        FROM ({WELL_FORMED_VOUCHERS})
        WINDOW so_far AS (PARTITION BY company_id, account_period
                          ORDER BY partition_no, record_offset)),
    pages AS (SELECT *, unnest(range(greatest((len(items) + 999) // 1000, 1))) AS page_no
              FROM ({LEDGER_MERGE_VOUCHERS}))
    SELECT company_id, account_period, page_no, coalesce(vouchers, 0) AS voucher_count,
           items[page_no * 1000 + 1 : page_no * 1000 + 1000] AS items
    FROM pages LEFT JOIN (SELECT *, count(*) AS vouchers FROM begun GROUP BY ALL)
        USING (company_id, account_period, page_no)"""

DUPLICATE_VOUCHER_IDS = f"""
    SELECT voucher_id, count(*) AS messages, min(sent_at) AS first_sent_at,
           max(sent_at) AS last_sent_at
    FROM ({WELL_FORMED_VOUCHERS}) GROUP BY voucher_id HAVING count(*) > 1"""

VOUCHER_ID_FIELDS = f"""
    SELECT DISTINCT voucher_id, (voucher_id >> 25) + 1480166465631 AS created_ms,
           epoch_ms(created_ms) AS created_at, ((voucher_id >> 23) & 3)::INT AS data_centre,
           ((voucher_id >> 7) & 65535)::INT AS worker, (voucher_id & 127)::INT AS sequence_no
    FROM ({WELL_FORMED_VOUCHERS})"""

VOUCHER_CODE_LISTS = """
    SELECT voucher_id, string_agg(subject_code, ',' ORDER BY subject_code) AS subject_codes,
           count(subject_code) AS code_count
    FROM voucher_items GROUP BY voucher_id"""

VOUCHER_UNPAIRED_AMOUNT = """
    SELECT voucher_id, count(*) AS amounts,
           bit_xor((subject_amount::DECIMAL(26,2) * 100)::BIGINT) AS xor_cents
    FROM voucher_items WHERE subject_amount IS NOT NULL GROUP BY voucher_id"""

VOUCHER_ITEMS_POSITIONAL_SCHEMA = """
    SELECT voucher_items_id::VARCHAR AS voucherItemsId, voucher_id::VARCHAR AS voucherId,
           company_id AS companyId, voucher_time AS voucherTime,
           voucher_abstract AS voucherAbstract, subject_id AS subjectId,
           subject_code AS subjectCode, subject_full_name AS subjectFullName,
           currency_code AS currencyCode, exchange_rate::DOUBLE AS exchangeRate,
           original_amount::DOUBLE AS originalAmount, subject_amount::DOUBLE AS subjectAmount,
           voucher_direction AS voucherDirection, lending_direction AS lendingDirection,
           sale_unit_name AS saleUnitName, qty::DOUBLE AS qty,
           notax_act_price::DOUBLE AS notaxActPrice, subject_sort::VARCHAR AS subjectSort
    FROM voucher_items"""

LARGEST_VOUCHER_ITEMS = """
    SELECT row_number() OVER (ORDER BY subject_amount DESC NULLS LAST, voucher_time,
                                       voucher_items_id)::INT AS position,
           voucher_items_id, company_id, voucher_time, subject_amount
    FROM voucher_items QUALIFY position <= 10"""

FILE_SQL_ITEM_SEARCH = """
    SELECT voucher_items_id, company_id, voucher_time, subject_full_name, currency_code,
           subject_amount AS amount, qty
    FROM voucher_items
    WHERE currency_code IN ('CNY', 'USD') AND year(voucher_time) = 2023 AND subject_amount > 1000
      AND coalesce(qty, 0) < 10 AND subject_full_name LIKE '%-%'"""

ITEM_SUBJECT_JOIN = """
    SELECT voucher_items_id, company_id, subject_code,
           i.subject_full_name AS item_full_name, s.subject_full_name AS master_full_name,
           i.lending_direction AS item_direction, s.lending_direction AS master_direction,
           item_full_name IS DISTINCT FROM master_full_name
               OR item_direction IS DISTINCT FROM master_direction AS differs
    FROM voucher_items i JOIN subject_info s USING (company_id, subject_code)"""

ITEM_BALANCE_LEFT_JOIN = """
    SELECT voucher_items_id, company_id, subject_code, account_period, subject_amount,
           sequence_id, ending_debit_amount, ending_credit_amount
    FROM (SELECT *, strftime(voucher_time, '%Y%m')::INT AS account_period FROM voucher_items)
    LEFT JOIN subject_balances USING (company_id, subject_code, account_period)"""

PERIOD_ARITHMETIC = """
    SELECT voucher_items_id, strftime(voucher_time, '%Y%m%d')::INT AS day_number,
           strftime(voucher_time, '%Y%m')::INT AS account_period,
           strftime(voucher_time + INTERVAL 1 MONTH, '%Y%m')::INT AS next_period,
           strftime(voucher_time - INTERVAL 3 MONTH, '%Y%m')::INT AS earlier_period,
           date_trunc('month', voucher_time)::DATE AS month_start,
           date_trunc('year', voucher_time)::DATE AS year_start,
           date_diff('month', voucher_time, DATE '2024-03-01')::INT AS months_to_current,
           epoch_ms(voucher_time - INTERVAL 8 HOUR) AS epoch_ms
    FROM voucher_items"""

SKEWED_KEY_GROUPS = """
    SELECT company_id, count(*) AS item_count, count(DISTINCT voucher_id) AS voucher_count,
           coalesce(sum(subject_amount), 0)::DECIMAL(26,2) AS total_amount,
           coalesce(sum(strlen(voucher_abstract)), 0)::BIGINT AS abstract_bytes,
           count(*) OVER () AS key_count
    FROM voucher_items GROUP BY company_id"""
