"""Reference SQL (DuckDB dialect) for the analyses, audits and risk queries.

Built on the warehouse statements of ``reference_sql``; the same conventions
apply (raw extracts as views, exact rounding in integer cents, ``{as_of}``).
"""

from __future__ import annotations

from paystar.plans.reference_sql import (
    AVG_SALE, GROSS, NET, REFUNDED, REFUNDS, credit_limit, lenient_int, mean, month_year,
    pct, strip, wide, with_warehouse, yes_no,
)
from paystar.sources.schemas import BUSINESS_COLUMNS

DEC = "DECIMAL(28,2)"


def _d(x: str) -> str:
    return f"CAST({x} AS {DEC})"


INGEST_RAW_EXTRACTS_SQL = """
SELECT 'transactions' AS entity, count(*) AS rows FROM txn_extract
UNION ALL SELECT 'users', count(*) FROM user_extract
UNION ALL SELECT 'cards', count(*) FROM card_extract
UNION ALL SELECT 'mcc', count(*) FROM mcc_extract"""

TRANSACTION_DATE_BOUNDS_SQL = with_warehouse("""
SELECT min(date) AS min_date, max(date) AS max_date,
       CAST(datediff('day', min(date), max(date)) + 1 AS INTEGER) AS days,
       count(date) AS dated_rows, count(*) - count(date) AS undated_rows
FROM clean_transactions""")

DAILY_REVENUE_SQL = with_warehouse(f"""
SELECT d.full_date, coalesce(f.n, 0) AS total_transactions,
       {_d('coalesce(f.g, 0)')} AS gross_revenue, {_d('coalesce(f.r, 0)')} AS total_refund_amount,
       {_d('coalesce(f.nt, 0)')} AS net_revenue, coalesce(f.rc, 0) AS refund_count
FROM dim_date d LEFT JOIN (
  SELECT date_key, count(*) AS n, {GROSS} AS g, {REFUNDED} AS r, {NET} AS nt, {REFUNDS} AS rc
  FROM fact GROUP BY date_key) f USING (date_key)""")

WEEKDAY_REVENUE_SQL = with_warehouse(f"""
SELECT *, {mean('total_transactions', 'calendar_days')} AS avg_daily_transactions
FROM (SELECT day_of_week, day_name, is_weekend, count(*) AS total_transactions,
             {_d(NET)} AS net_revenue FROM fact JOIN dim_date USING (date_key) GROUP BY ALL)
JOIN (SELECT day_of_week, count(*) AS calendar_days FROM dim_date GROUP BY ALL) USING (day_of_week)""")

MONTHLY_CHANNEL_MIX_SQL = with_warehouse(f"""
SELECT *, {pct('total_transactions', 'sum(total_transactions) OVER (PARTITION BY year, month)')}
         AS share_pct
FROM (SELECT year, month, use_chip, count(*) AS total_transactions,
             {_d('coalesce(sum(amount), 0)')} AS net_revenue
      FROM fact JOIN dim_date USING (date_key) GROUP BY ALL)""")

CARD_BRAND_SPEND_SQL = with_warehouse(f"""
SELECT card_brand, card_type, count(*) AS total_transactions, {_d(GROSS)} AS gross_revenue,
       {_d(NET)} AS net_revenue, {REFUNDS} AS refund_count, count(DISTINCT card_key) AS cards,
       {AVG_SALE} AS avg_transaction_amount
FROM fact JOIN dim_card USING (card_key) GROUP BY card_brand, card_type""")

SPEND_BY_DEMOGRAPHIC_SQL = with_warehouse(f"""
SELECT gender, employment_status, education_level, count(DISTINCT customer_key) AS customers,
       count(*) AS total_transactions, {_d(GROSS)} AS gross_revenue, {_d(NET)} AS net_revenue,
       {mean(GROSS, 'count(DISTINCT customer_key)')} AS spend_per_customer
FROM fact JOIN dim_customer USING (customer_key)
GROUP BY gender, employment_status, education_level""")

ISSUER_BANK_PORTFOLIO_SQL = with_warehouse(f"""
SELECT issuer_bank_name, count(*) AS cards, count(DISTINCT client_id) AS customers,
       {_d('sum(credit_limit)')} AS total_credit_limit,
       count(*) FILTER (WHERE issuer_risk_rating = 'High') AS high_risk_cards,
       count(*) FILTER (WHERE issuer_risk_rating = 'Medium') AS medium_risk_cards,
       count(*) FILTER (WHERE issuer_risk_rating = 'Low') AS low_risk_cards,
       count(*) FILTER (WHERE card_on_dark_web) AS dark_web_cards,
       {pct('count(*) FILTER (WHERE card_on_dark_web)', 'count(*)')} AS dark_web_pct
FROM dim_card GROUP BY issuer_bank_name""")

DARK_WEB_EXPOSURE_SQL = with_warehouse(f"""
SELECT c.customer_id, count(DISTINCT f.card_key) AS exposed_cards, count(*) AS total_transactions,
       {_d(GROSS)} AS gross_revenue, count(*) FILTER (WHERE errors <> 'N/A') AS error_transactions,
       min(d.full_date) AS first_date, max(d.full_date) AS last_date
FROM fact f JOIN dim_card k ON f.card_key = k.card_key AND k.card_on_dark_web
JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.customer_id""")

CUSTOMER_RFM_SQL = with_warehouse(f"""
, r AS (SELECT c.customer_id, d.full_date, f.is_refund, f.amount
        FROM fact f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_key)),
per AS (SELECT customer_id,
               CAST(datediff('day', max(full_date), (SELECT max(full_date) FROM r)) AS INTEGER)
                 AS recency_days,
               count(*) FILTER (WHERE NOT is_refund) AS frequency, {_d(GROSS)} AS monetary
        FROM r GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days) - 1) / count(*) OVER ()) AS INTEGER)
         AS r_score,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY frequency DESC) - 1) / count(*) OVER ())
            AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY monetary DESC) - 1) / count(*) OVER ())
            AS INTEGER) AS m_score
FROM per""")

CUSTOMER_COHORTS_SQL = with_warehouse(f"""
, monthly AS (SELECT customer_key, year * 12 + month - 1 AS m, coalesce(sum(amount), 0) AS net
              FROM fact JOIN dim_date USING (date_key) WHERE customer_key IS NOT NULL
              GROUP BY ALL),
tagged AS (SELECT *, min(m) OVER (PARTITION BY customer_key) AS first_m FROM monthly),
sizes AS (SELECT first_m, count(*) AS cohort_size FROM tagged WHERE m = first_m GROUP BY first_m)
SELECT CAST(first_m // 12 AS INTEGER) AS cohort_year, CAST(first_m % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - first_m AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, {_d('sum(net)')} AS net_revenue,
       {pct('count(*)', 'any_value(cohort_size)')} AS retention_pct
FROM tagged JOIN sizes USING (first_m) GROUP BY first_m, m""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_warehouse("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT client_id) AS active_customers, count(DISTINCT card_id) AS active_cards,
       count(DISTINCT merchant_id) AS active_merchants, count(*) AS total_transactions
FROM clean_transactions WHERE date IS NOT NULL GROUP BY ALL""")

CUSTOMER_RETENTION_MONTHLY_SQL = with_warehouse(f"""
, act AS (SELECT DISTINCT client_id, year(date) * 12 + month(date) - 1 AS m
          FROM clean_transactions WHERE date IS NOT NULL AND client_id IS NOT NULL)
SELECT CAST(a.m // 12 AS INTEGER) AS year, CAST(a.m % 12 + 1 AS INTEGER) AS month,
       count(*) AS active_customers, count(b.client_id) AS retained,
       {pct('count(b.client_id)', 'count(*)')} AS retention_pct
FROM act a LEFT JOIN act b ON a.client_id = b.client_id AND b.m = a.m + 1
WHERE a.m < (SELECT max(m) FROM act) GROUP BY a.m""")

REVENUE_ROLLUP_STATE_MONTH_SQL = with_warehouse(f"""
SELECT CASE GROUPING(merchant_state, year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state'
            WHEN 2 THEN 'year' ELSE 'total' END AS level,
       merchant_state, year, count(*) AS total_transactions, {_d(NET)} AS net_revenue
FROM fact JOIN dim_merchant USING (merchant_key) JOIN dim_date USING (date_key)
GROUP BY CUBE (merchant_state, year)""")

_LTV = f"""ltv AS (
  SELECT customer_id, count(*) AS total_transactions, {_d(GROSS)} AS lifetime_spend,
         min(full_date) AS first_transaction_date, max(full_date) AS last_transaction_date
  FROM fact JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
  GROUP BY customer_id)"""

_CHANNEL = f"""channel AS (
  SELECT customer_id,
         {pct("count(*) FILTER (WHERE use_chip = 'Online')", 'count(*)')} AS online_pct,
         {pct("count(*) FILTER (WHERE use_chip = 'In-Store')", 'count(*)')} AS instore_pct
  FROM fact JOIN dim_customer USING (customer_key) GROUP BY customer_id)"""

_CARDS = """holdings AS (
  SELECT c.customer_id, count(k.card_key) AS total_cards,
         count(*) FILTER (WHERE k.card_on_dark_web) AS dark_web_cards
  FROM dim_customer c LEFT JOIN dim_card k ON c.customer_id = k.client_id GROUP BY c.customer_id)"""

_FLAGGED = f"""stats AS (
  SELECT customer_key,
         avg(CAST(amount AS DOUBLE)) AS customer_avg_amount,
         stddev_samp(amount) AS std
  FROM fact WHERE NOT is_refund AND customer_key IS NOT NULL GROUP BY customer_key),
flagged AS (
  SELECT f.transaction_id, c.customer_id, f.card_key, d.full_date, f.amount,
         s.customer_avg_amount, f.use_chip, f.errors, k.card_on_dark_web,
         CASE WHEN k.card_on_dark_web THEN 'Dark Web Card'
              WHEN f.errors <> 'N/A' THEN 'Transaction Error'
              WHEN CAST(f.amount AS DOUBLE) > CAST(s.customer_avg_amount AS DOUBLE) + 3 * s.std
                THEN 'High Value Outlier' END AS flag_reason
  FROM fact f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_card k ON f.card_key = k.card_key
  JOIN dim_customer c ON f.customer_key = c.customer_key JOIN stats s ON f.customer_key = s.customer_key)"""

SUSPICIOUS_TRANSACTIONS_SQL = with_warehouse(f"""
, {_FLAGGED}
SELECT * FROM flagged WHERE flag_reason IS NOT NULL""")

CUSTOMER_360_SQL = with_warehouse(f"""
, {_LTV}, {_CHANNEL}, {_CARDS}, {_FLAGGED}
SELECT c.customer_id, l.total_transactions, l.lifetime_spend, l.first_transaction_date,
       l.last_transaction_date, ch.online_pct, ch.instore_pct, h.total_cards, h.dark_web_cards,
       coalesce((SELECT count(*) FROM flagged x WHERE x.customer_id = c.customer_id
                 AND x.flag_reason IS NOT NULL), 0) AS flagged_transactions
FROM dim_customer c LEFT JOIN ltv l USING (customer_id) LEFT JOIN channel ch USING (customer_id)
LEFT JOIN holdings h USING (customer_id)""")

MERCHANT_SCORECARD_SQL = with_warehouse(f"""
SELECT merchant_id, merchant_city, merchant_state, count(*) AS total_transactions,
       {_d(NET)} AS net_revenue, {REFUNDS} AS refund_count,
       count(*) FILTER (WHERE errors <> 'N/A') AS error_count,
       count(DISTINCT customer_key) AS customers, count(DISTINCT mcc_key) AS categories,
       {pct("count(*) FILTER (WHERE use_chip = 'Online')", 'count(*)')} AS online_share_pct
FROM fact JOIN dim_merchant USING (merchant_key) GROUP BY ALL""")

CATEGORY_SHARE_BY_STATE_SQL = with_warehouse(f"""
SELECT *, {pct('net_revenue', 'sum(net_revenue) OVER (PARTITION BY merchant_state)')} AS share_pct
FROM (SELECT merchant_state, mcc_code, description AS category, {_d(NET)} AS net_revenue
      FROM fact JOIN dim_merchant USING (merchant_key) JOIN dim_mcc USING (mcc_key)
      WHERE merchant_state <> 'N/A' GROUP BY ALL)""")

CARD_EXPIRY_SCHEDULE_SQL = with_warehouse(f"""
SELECT expires,
       CASE WHEN expires <> 'Unknown' THEN CAST(substr(expires, 4, 4) AS INTEGER) END AS expiry_year,
       CASE WHEN expires <> 'Unknown' THEN CAST(substr(expires, 1, 2) AS INTEGER) END AS expiry_month,
       count(*) AS cards, count(*) FILTER (WHERE has_chip) AS with_chip,
       count(*) FILTER (WHERE card_on_dark_web) AS dark_web,
       {_d('sum(credit_limit)')} AS total_credit_limit
FROM dim_card GROUP BY expires""")

MERCHANT_MONTHLY_TREND_SQL = with_warehouse(f"""
SELECT *, lag(net_revenue) OVER w AS prev_net_revenue,
       {_d('net_revenue - lag(net_revenue) OVER w')} AS change
FROM (SELECT merchant_id, year, month, count(*) AS total_transactions, {_d(NET)} AS net_revenue
      FROM fact JOIN dim_merchant USING (merchant_key) JOIN dim_date USING (date_key) GROUP BY ALL)
WINDOW w AS (PARTITION BY merchant_id ORDER BY year, month)""")

TOP_MERCHANTS_PER_STATE_SQL = with_warehouse(f"""
SELECT merchant_state, rank, merchant_id, merchant_city, total_transactions, net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY merchant_state
                                   ORDER BY net_revenue DESC, merchant_id) AS rank
      FROM (SELECT merchant_state, merchant_id, merchant_city, count(*) AS total_transactions,
                   {_d(NET)} AS net_revenue
            FROM fact JOIN dim_merchant USING (merchant_key)
            WHERE merchant_state <> 'N/A' GROUP BY ALL))
WHERE rank <= 10""")

TOP_CUSTOMERS_BY_SPEND_SQL = with_warehouse(f"""
, {_LTV}
SELECT CAST(row_number() OVER (ORDER BY lifetime_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, lifetime_spend,
       {pct('lifetime_spend', '(SELECT sum(lifetime_spend) FROM ltv)')} AS spend_share_pct,
       {_d('sum(lifetime_spend) OVER (ORDER BY lifetime_spend DESC, customer_id ROWS UNBOUNDED PRECEDING)')} AS cumulative_spend
FROM ltv ORDER BY lifetime_spend DESC, customer_id LIMIT 100""")

ROLLING_30D_CUSTOMER_SPEND_SQL = with_warehouse(f"""
SELECT client_id, date, day_transactions, day_gross,
       sum(day_transactions) OVER w AS rolling_30d_transactions,
       {_d('sum(day_gross) OVER w')} AS rolling_30d_gross
FROM (SELECT client_id, date, count(*) AS day_transactions,
             {_d('coalesce(sum(amount) FILTER (WHERE amount > 0), 0)')} AS day_gross
      FROM clean_transactions WHERE client_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY client_id ORDER BY date
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)""")

REFUND_RATE_BY_MERCHANT_SQL = with_warehouse(f"""
SELECT merchant_id, count(*) AS total_transactions, {_d(GROSS)} AS gross_revenue,
       {_d(REFUNDED)} AS total_refund_amount, {REFUNDS} AS refund_count,
       {pct(REFUNDS, 'count(*)')} AS refund_rate_pct, {pct(REFUNDED, GROSS)} AS refund_value_pct
FROM fact JOIN dim_merchant USING (merchant_key) GROUP BY merchant_id""")

MASKED_CARD_DIMENSION_SQL = with_warehouse("""
SELECT card_key, card_id, client_id, card_brand, card_type, right(card_number, 4) AS card_last4,
       expires, has_chip, credit_limit, card_on_dark_web, issuer_bank_name, issuer_risk_rating
FROM dim_card""")

LAYER_ROW_AUDIT_SQL = with_warehouse("""
SELECT 'raw' AS stage, 'transactions' AS entity, count(*) AS rows FROM txn_extract
UNION ALL SELECT 'raw', 'users', count(*) FROM user_extract
UNION ALL SELECT 'raw', 'cards', count(*) FROM card_extract
UNION ALL SELECT 'raw', 'mcc', count(*) FROM mcc_extract
UNION ALL SELECT 'clean', 'transactions', count(*) FROM clean_transactions
UNION ALL SELECT 'clean', 'users', count(*) FROM clean_users
UNION ALL SELECT 'clean', 'cards', count(*) FROM clean_cards
UNION ALL SELECT 'clean', 'mcc', count(*) FROM clean_mcc
UNION ALL SELECT 'mcc_numeric', 'mcc', count(*) FROM mcc_numeric
UNION ALL SELECT 'dimension', 'date', count(*) FROM dim_date
UNION ALL SELECT 'dimension', 'customer', count(*) FROM dim_customer
UNION ALL SELECT 'dimension', 'card', count(*) FROM dim_card
UNION ALL SELECT 'dimension', 'merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'dimension', 'mcc', count(*) FROM dim_mcc
UNION ALL SELECT 'fact', 'transactions', count(*) FROM fact""")

_EXTRACT_COLUMNS = {
    "txn_extract": BUSINESS_COLUMNS["transactions"] + ["src_file", "loaded_at"],
    "user_extract": BUSINESS_COLUMNS["users"] + ["src_row"],
    "card_extract": BUSINESS_COLUMNS["cards"] + ["src_row"],
    "mcc_extract": BUSINESS_COLUMNS["mcc"] + ["src_row"],
}


def _profile(table: str, column: str) -> str:
    v = f"CAST({column} AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {strip(v)} = '') AS empty, "
            f"count(*) FILTER (WHERE lower({strip(v)}) IN ('n/a', 'unknown', 'none')) AS placeholder, "
            f"count(DISTINCT {column}) AS distinct_values FROM {table}")


NULL_PROFILE_SQL = "\nUNION ALL ".join(
    _profile(t, c) for t, cols in _EXTRACT_COLUMNS.items() for c in cols)


def _fails(entity: str) -> list[tuple[str, str, str]]:
    if entity == "users":
        def num(c):
            return f"({c} IS NOT NULL AND {lenient_int(c)} IS NULL)"

        def money_fail(c):
            s = f"replace(replace({strip(c)}, '$', ''), ',', '')"
            last = f"lower(right({s}, 1))"
            body = f"(CASE WHEN {last} IN ('k', 'm') THEN left({s}, length({s}) - 1) ELSE {s} END)"
            return f"({c} IS NOT NULL AND {wide(body)} IS NULL)"

        score = lenient_int("credit_score")
        count = wide("num_credit_cards")
        return [
            ("birth_year", num("birth_year"), "false"),
            ("birth_month", num("birth_month"), "false"),
            ("retirement_age", num("retirement_age"), "false"),
            ("credit_score", num("credit_score"),
             f"({score} IS NOT NULL AND {score} NOT BETWEEN 300 AND 850)"),
            ("num_credit_cards", f"(num_credit_cards IS NOT NULL AND {count} IS NULL)",
             f"({count} IS NOT NULL AND {count} < 0)"),
            ("latitude", f"(latitude IS NOT NULL AND {wide('latitude')} IS NULL)", "false"),
            ("longitude", f"(longitude IS NOT NULL AND {wide('longitude')} IS NULL)", "false"),
            ("per_capita_income", money_fail("per_capita_income"), "false"),
            ("yearly_income", money_fail("yearly_income"), "false"),
            ("total_debt", money_fail("total_debt"), "false"),
        ]
    s = f"replace(replace({strip('credit_limit')}, '$', ''), ',', '')"
    sentinel = f"lower({s}) IN ('n/a', 'error_value', 'limit_unknown', '9999999', '')"
    return [
        ("credit_limit", f"(credit_limit IS NOT NULL AND NOT ({sentinel}) AND "
                         f"{credit_limit('credit_limit')} IS NULL)",
         f"(credit_limit IS NOT NULL AND {sentinel})"),
        ("expires", f"(expires IS NOT NULL AND {month_year('expires')} = 'Unknown')", "false"),
        ("acct_open_date", f"(acct_open_date IS NOT NULL AND {month_year('acct_open_date')} = 'Unknown')",
         "false"),
        ("year_pin_last_changed", f"(year_pin_last_changed IS NOT NULL AND "
                                  f"{lenient_int('year_pin_last_changed')} IS NULL)", "false"),
        ("has_chip", f"(has_chip IS NOT NULL AND {yes_no('has_chip')} IS NULL)", "false"),
        ("card_on_dark_web", f"(card_on_dark_web IS NOT NULL AND {yes_no('card_on_dark_web')} IS NULL)",
         "false"),
        ("cvv", "(nullif(cvv, '') IS NOT NULL AND TRY_CAST(nullif(cvv, '') AS DECIMAL(38,6)) IS NULL)",
         "false"),
    ]


COLUMN_PARSE_FAILURES_SQL = "\nUNION ALL ".join(
    f"SELECT '{entity}' AS entity, '{col}' AS column_name, count(*) AS total, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {failed}) AS failed, count(*) FILTER (WHERE {rejected}) AS rejected "
    f"FROM {table}"
    for entity, table in [("users", "user_extract"), ("cards", "card_extract")]
    for col, failed, rejected in _fails(entity))

_TXN = ", ".join(BUSINESS_COLUMNS["transactions"])
_USER_ATTRS = BUSINESS_COLUMNS["users"][1:]

DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, count(*) AS occurrences,
       count(DISTINCT struct_pack({_TXN})) AS distinct_contents,
       count(DISTINCT struct_pack({_TXN})) = 1 AS same_content,
       count(DISTINCT src_file) AS files, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM txn_extract WHERE id IS NOT NULL GROUP BY CAST(id AS BIGINT) HAVING count(*) >= 2"""

DUPLICATE_HOLDER_VERSIONS_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, count(*) AS versions,
       count(DISTINCT struct_pack({', '.join(_USER_ATTRS)})) AS distinct_versions,
       max(src_row) AS winning_src_row,
       list_sort(list_filter([{', '.join(
           f"CASE WHEN count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) > 1 THEN '{c}' END"
           for c in _USER_ATTRS)}], lambda x: x IS NOT NULL)) AS changed_columns
FROM user_extract WHERE id IS NOT NULL GROUP BY CAST(id AS INTEGER) HAVING count(*) >= 2"""

SHARED_CARD_NUMBERS_SQL = f"""
WITH typed AS (
  SELECT CAST(trunc({wide('id')}) AS INTEGER) AS cid,
         CAST(CAST(trunc(CAST(nullif(card_number, '') AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR)
           AS num, src_row
  FROM card_extract WHERE {wide('id')} IS NOT NULL)
SELECT num AS card_number, list_sort(list(DISTINCT cid)) AS card_ids, arg_max(cid, src_row) AS kept_card_id,
       count(*) AS rows
FROM typed WHERE num IS NOT NULL GROUP BY num HAVING count(DISTINCT cid) >= 2"""

CARD_ID_FANOUT_SQL = with_warehouse("""
, multi AS (SELECT card_id, count(*) AS card_keys FROM dim_card GROUP BY card_id HAVING count(*) >= 2)
SELECT m.card_id, m.card_keys, count(t.card_id) AS transactions,
       count(t.card_id) * (m.card_keys - 1) AS extra_fact_rows
FROM multi m LEFT JOIN clean_transactions t ON t.card_id = m.card_id GROUP BY m.card_id, m.card_keys""")


def _orphans(name: str, key: str, dim: str, dim_key: str) -> str:
    return (f"SELECT '{name}' AS lookup, count(*) FILTER (WHERE t.{key} IS NULL) AS null_keys, "
            f"count(*) FILTER (WHERE t.{key} IS NOT NULL AND d.k IS NULL) AS unmatched_rows, "
            f"count(DISTINCT t.{key}) FILTER (WHERE t.{key} IS NOT NULL AND d.k IS NULL) AS unmatched_keys "
            f"FROM clean_transactions t LEFT JOIN (SELECT DISTINCT {dim_key} AS k FROM {dim}) d "
            f"ON t.{key} = d.k")


ORPHAN_TRANSACTIONS_SQL = with_warehouse("\n" + "\nUNION ALL ".join([
    _orphans("customer", "client_id", "dim_customer", "customer_id"),
    _orphans("card", "card_id", "dim_card", "card_id"),
    _orphans("merchant", "merchant_id", "dim_merchant", "merchant_id"),
    _orphans("mcc", "mcc", "dim_mcc", "mcc_code"),
    _orphans("date", "date", "dim_date", "full_date"),
]))

MERCHANT_LOCATION_CONFLICTS_SQL = with_warehouse("""
SELECT p.merchant_id, count(*) AS locations, any_value(b.merchant_city) AS chosen_city,
       any_value(b.merchant_state) AS chosen_state, any_value(b.n) AS chosen_rows,
       sum(p.n) - any_value(b.n) AS other_rows
FROM merchant_pairs p JOIN merchant_best b USING (merchant_id)
GROUP BY p.merchant_id HAVING count(*) >= 2""")

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH firsts AS (SELECT {_TXN}, min(loaded_at) AS first_at FROM txn_extract GROUP BY ALL),
tagged AS (
  SELECT t.loaded_at, f.first_at,
         datediff('day', CAST(CAST(t.date AS TIMESTAMP) AS DATE), CAST(t.loaded_at AS DATE)) AS lag_days
  FROM txn_extract t JOIN firsts f ON {' AND '.join(f't.{c} IS NOT DISTINCT FROM f.{c}' for c in BUSINESS_COLUMNS['transactions'])}
  WHERE t.date IS NOT NULL)
SELECT CAST(year(loaded_at) AS INTEGER) AS load_year, CAST(month(loaded_at) AS INTEGER) AS load_month,
       count(*) AS rows, count(*) FILTER (WHERE lag_days <= 1) AS on_time,
       count(*) FILTER (WHERE lag_days BETWEEN 2 AND 30) AS late_2_to_30,
       count(*) FILTER (WHERE lag_days > 30) AS late_over_30,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE loaded_at > first_at) AS resent
FROM tagged GROUP BY ALL"""

CARD_DAILY_VELOCITY_SQL = with_warehouse(f"""
SELECT card_id, date, count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
       count(DISTINCT merchant_state) FILTER (WHERE merchant_state <> 'N/A') AS states,
       {_d('coalesce(sum(amount) FILTER (WHERE amount > 0), 0)')} AS gross,
       count(*) FILTER (WHERE errors <> 'N/A') AS errors
FROM clean_transactions WHERE card_id IS NOT NULL AND date IS NOT NULL
GROUP BY card_id, date HAVING count(*) > 10""")

DUPLICATE_CHARGE_CANDIDATES_SQL = with_warehouse(f"""
SELECT card_id, merchant_id, date, amount, count(DISTINCT id) AS charges,
       list_sort(list(DISTINCT id)) AS transaction_ids,
       {_d('amount * (count(DISTINCT id) - 1)')} AS extra_amount
FROM clean_transactions
WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND date IS NOT NULL
  AND id IS NOT NULL
GROUP BY card_id, merchant_id, date, amount HAVING count(DISTINCT id) >= 2""")

REFUND_TO_SALE_MATCH_SQL = with_warehouse("""
, sales AS (SELECT card_id, merchant_id, amount, date, max(id) AS id FROM clean_transactions
            WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL
              AND date IS NOT NULL GROUP BY ALL),
refunds AS (SELECT id, date, card_id, merchant_id, amount, -amount AS pos FROM clean_transactions
            WHERE amount < 0)
SELECT r.id AS refund_id, r.date AS refund_date, r.card_id, r.merchant_id, r.amount AS refund_amount,
       s.id AS sale_id, s.date AS sale_date,
       CAST(datediff('day', s.date, r.date) AS INTEGER) AS days_to_refund
FROM refunds r ASOF LEFT JOIN sales s
  ON r.card_id = s.card_id AND r.merchant_id = s.merchant_id AND r.pos = s.amount
 AND r.date >= s.date""")

ERROR_TYPE_COUNTS_SQL = with_warehouse(f"""
, parts AS (
  SELECT use_chip, amount,
         list_distinct(list_filter(list_transform(string_split(errors, ','), lambda p: trim(p, ' ')),
                                   lambda p: p <> '')) AS types
  FROM clean_transactions WHERE errors NOT IN ('N/A', ''))
SELECT error_type, use_chip, count(*) AS transactions,
       count(*) FILTER (WHERE len(types) > 1) AS combined,
       {_d('coalesce(sum(amount), 0)')} AS amount_total
FROM (SELECT unnest(types) AS error_type, use_chip, amount, types FROM parts)
GROUP BY error_type, use_chip""")

QUARANTINE_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN TRY_CAST(id AS BIGINT) IS NULL THEN 'bad_id'
    WHEN (client_id IS NOT NULL AND TRY_CAST(client_id AS INTEGER) IS NULL)
      OR (card_id IS NOT NULL AND TRY_CAST(card_id AS INTEGER) IS NULL)
      OR (merchant_id IS NOT NULL AND TRY_CAST(merchant_id AS INTEGER) IS NULL)
      OR (mcc IS NOT NULL AND TRY_CAST(mcc AS INTEGER) IS NULL) THEN 'bad_key'
    WHEN date IS NOT NULL AND TRY_CAST(date AS TIMESTAMP) IS NULL THEN 'bad_date'
    WHEN amount IS NOT NULL
      AND TRY_CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2)) IS NULL
      THEN 'bad_amount' END AS reason
  FROM txn_extract) WHERE reason IS NOT NULL"""

#: Queries with a reference statement here, by name.
# Every later attempt of a failed payment.
RETRY_RECOVERY_SQL = f"""
WITH a AS (SELECT attempt_id, attempted_at AS t, CAST(card_id AS INTEGER) AS card, CAST(merchant_id AS INTEGER) AS merchant,
                  CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2)) AS amount, errors FROM auth_log),
f AS (SELECT x.attempt_id, x.errors, count(y.attempt_id) > 0 AS retried,
             epoch_us(min(y.t) FILTER (WHERE y.errors IS NULL)) - epoch_us(any_value(x.t)) AS wait
      FROM a x LEFT JOIN a y ON x.card = y.card AND x.merchant = y.merchant AND x.amount = y.amount
                            AND y.t > x.t AND y.t <= x.t + INTERVAL 24 HOUR
      WHERE x.errors IS NOT NULL GROUP BY x.attempt_id, x.errors)
SELECT errors, count(*) AS failed_attempts, count(*) FILTER (WHERE retried) AS retried, count(wait) AS recovered,
       {pct('count(wait)', 'count(*)')} AS recovery_pct, avg(wait) / 1e6 AS avg_recovery_seconds
FROM f GROUP BY errors"""

# Customers joined with themselves over their categories.
CATEGORY_AFFINITY_SQL = with_warehouse("""
, buys AS (SELECT DISTINCT client_id, mcc FROM clean_transactions WHERE amount > 0 AND client_id IS NOT NULL AND mcc IS NOT NULL),
sizes AS (SELECT mcc, count(*) AS n FROM buys GROUP BY mcc)
SELECT a.mcc AS mcc_a, b.mcc AS mcc_b, any_value(x.n) AS customers_a, any_value(y.n) AS customers_b, count(*) AS customers_both,
       count(*)::DOUBLE * (SELECT count(DISTINCT client_id) FROM buys) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM buys a JOIN buys b ON a.client_id = b.client_id AND a.mcc < b.mcc
JOIN sizes x ON x.mcc = a.mcc JOIN sizes y ON y.mcc = b.mcc
GROUP BY a.mcc, b.mcc""")

CREDIT_UTILISATION_SQL = with_warehouse(f"""
SELECT *, {pct('net_spend', 'total_credit_limit')} AS utilisation_pct,
       coalesce(net_spend > total_credit_limit, false) AS over_limit
FROM (SELECT t.client_id AS customer_id, year(t.date) AS year, month(t.date) AS month,
             {_d('coalesce(sum(t.amount), 0)')} AS net_spend, {_d('any_value(l.total)')} AS total_credit_limit
      FROM clean_transactions t JOIN dim_customer c ON t.client_id = c.customer_id
      LEFT JOIN (SELECT client_id, sum(credit_limit) AS total FROM dim_card GROUP BY 1) l ON l.client_id = t.client_id
      WHERE t.date IS NOT NULL GROUP BY 1, 2, 3)""")

ORACLE_NAMES = [
    "credit_utilisation",
    "retry_recovery", "category_affinity",
    "ingest_raw_extracts", "transaction_date_bounds", "daily_revenue", "weekday_revenue",
    "monthly_channel_mix", "card_brand_spend", "spend_by_demographic", "issuer_bank_portfolio",
    "dark_web_exposure", "customer_rfm", "customer_cohorts", "monthly_active_customers",
    "customer_retention_monthly", "revenue_rollup_state_month", "suspicious_transactions",
    "customer_360", "merchant_scorecard", "category_share_by_state", "card_expiry_schedule",
    "merchant_monthly_trend", "top_merchants_per_state", "top_customers_by_spend",
    "rolling_30d_customer_spend", "refund_rate_by_merchant", "masked_card_dimension",
    "layer_row_audit", "null_profile", "column_parse_failures", "duplicate_transaction_ids",
    "duplicate_holder_versions", "shared_card_numbers", "card_id_fanout", "orphan_transactions",
    "merchant_location_conflicts", "late_arrival_profile", "card_daily_velocity",
    "duplicate_charge_candidates", "refund_to_sale_match", "error_type_counts",
    "quarantine_transactions",
]

