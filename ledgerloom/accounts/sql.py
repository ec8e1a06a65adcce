"""Independent DuckDB reference SQL used to test the account queries."""

SUBJECT_PARENT_JOIN = """
    SELECT c.subject_id, c.company_id, c.subject_code, c.subject_name, p.subject_id AS parent_id,
           p.subject_code AS parent_code, p.subject_name AS parent_name
    FROM subject_info c
    JOIN subject_info p ON p.company_id = c.company_id AND p.subject_code = c.subject_parent_code"""

SUBJECT_CHILDREN_REDUCE = """
    SELECT company_id, subject_parent_code, count(*) AS children,
           string_agg(subject_name, '' ORDER BY subject_id) AS names,
           coalesce(sum(initial_amount), 0)::DECIMAL(26,2) AS initial_total
    FROM subject_info GROUP BY ALL"""

SUBJECT_CAMEL_CASE_NAMES = """
    SELECT subject_id AS subjectId, company_id AS companyId, subject_code AS subjectCode,
           subject_name AS subjectName, subject_full_name AS subjectFullName,
           subject_category AS subjectCategory, lending_direction AS lendingDirection,
           initial_amount AS initialAmount, initial_qty AS initialQty,
           subject_parent_code AS subjectParentCode, shard_no AS shardNo
    FROM subject_info"""

DATABASE_TABLE_COPY = """
    SELECT subject_id, company_id, subject_code, subject_name, subject_full_name, initial_amount,
           initial_qty, shard_no
    FROM subject_info"""

LEDGER_CATEGORY_TOTALS = """
    SELECT *, (ending_debit_amount - ending_credit_amount)::DECIMAL(26,2) AS ending_net
    FROM (SELECT company_id, account_period, subject_category, count(*) AS accounts,
                 coalesce(sum(current_debit_amount), 0)::DECIMAL(26,2) AS current_debit_amount,
                 coalesce(sum(current_credit_amount), 0)::DECIMAL(26,2) AS current_credit_amount,
                 coalesce(sum(ending_debit_amount), 0)::DECIMAL(26,2) AS ending_debit_amount,
                 coalesce(sum(ending_credit_amount), 0)::DECIMAL(26,2) AS ending_credit_amount
          FROM subject_balances WHERE length(subject_code) = 4 GROUP BY ALL)"""

PERIOD_MONTH_RANGES = """
    SELECT *,
           list_filter(range(first_period, 202404), lambda p: p % 100 BETWEEN 1 AND 12)::INT[]
               AS months_through,
           list_filter(range(first_period, 202403), lambda p: p % 100 BETWEEN 1 AND 12)::INT[]
               AS months_until
    FROM (SELECT company_id, subject_code, min(account_period) AS first_period
          FROM subject_balances GROUP BY ALL)"""
