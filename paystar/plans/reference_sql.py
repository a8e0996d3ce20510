"""Reference SQL (DuckDB dialect) for the warehouse and its marts.

Each constant is one complete statement over the raw extracts registered as
views ``txn_extract``, ``user_extract``, ``card_extract`` and ``mcc_extract``.
They restate the rules in plain SQL and serve as an independent check of the
DataFrame plans. DuckDB divides decimals in floating point, so every rounded
mean and percentage is computed in integer cents with halves away from zero.
``{as_of}`` in a statement stands for the day ages are computed for.
"""

from __future__ import annotations

from paystar.functions.vocab import VOCABULARIES, alias_pairs

WS = r"[\t\n\v\f\r ]"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(c: str) -> str:
    return f"regexp_replace({strip(c)}, '{WS}+', ' ', 'g')"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def lookup(c: str, column: str) -> str:
    whens = " ".join(f"WHEN '{a.replace(chr(39), chr(39) * 2)}' THEN '{v.replace(chr(39), chr(39) * 2)}'"
                     for a, v in alias_pairs(VOCABULARIES[column]))
    return f"(CASE {c} {whens} ELSE {c} END)"


def wide(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(28,10))"


def lenient_int(c: str) -> str:
    return f"TRY_CAST(round({wide(c)}, 0) AS INTEGER)"


def round_half_away(num: str, den: str) -> str:
    """round(num / den) for integers, halves away from zero; NULL when den is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def as_ratio(hundredths: str) -> str:
    return f"CAST(CAST({hundredths} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


def pct(a: str, b: str) -> str:
    """100 * a / b to 2 places; a and b exact (counts or money)."""
    return as_ratio(round_half_away(f"10000 * {cents(a)}", cents(b)))


def mean(total: str, count: str) -> str:
    """total / count to 2 places; total money, count an integer."""
    return as_ratio(round_half_away(cents(total), f"CAST({count} AS HUGEINT)"))


def money(x: str) -> str:
    return f"TRY_CAST(round({x}, 2) AS DECIMAL(18,2))"


def suffix_number(s: str) -> str:
    last = f"lower(right({s}, 1))"
    body = f"(CASE WHEN {last} IN ('k', 'm') THEN left({s}, length({s}) - 1) ELSE {s} END)"
    mult = f"(CASE {last} WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END)"
    return f"({wide(body)} * {mult})"


def money_text(c: str) -> str:
    return f"replace(replace({strip(c)}, '$', ''), ',', '')"


def parse_money(c: str) -> str:
    return f"coalesce({money(suffix_number(money_text(c)))}, 0)"


def credit_limit(c: str) -> str:
    s = money_text(c)
    return (f"(CASE WHEN {c} IS NULL THEN CAST(0 AS DECIMAL(18,2)) "
            f"WHEN lower({s}) IN ('n/a', 'error_value', 'limit_unknown', '9999999', '') THEN NULL "
            f"WHEN lower({s}) = 'ten thousand' THEN CAST(10000 AS DECIMAL(18,2)) "
            f"WHEN lower(right({s}, 1)) IN ('k', 'm') THEN {money(suffix_number(s))} "
            f"ELSE {money(f'abs({wide(s)})')} END)")


def month_year(c: str) -> str:
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    pos = f"list_position({months}, lower(substr({c}, 1, 3)))"
    yy = f"TRY_CAST(substr({c}, 5, 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-[0-9]{{2}}') AND {pos} > 0 THEN "
            f"lpad(CAST({pos} AS VARCHAR), 2, '0') || '/' || "
            f"CAST(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END AS VARCHAR) "
            f"ELSE 'Unknown' END)")


def yes_no(c: str) -> str:
    return f"(CASE upper({strip(c)}) WHEN 'YES' THEN true WHEN 'NO' THEN false END)"


def int_text(c: str) -> str:
    return f"CAST(CAST(trunc(CAST(nullif({c}, '') AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR)"


def title_upper_words(c: str) -> str:
    return (f"array_to_string(list_transform(string_split_regex({strip(c)}, '{WS}+'), "
            f"lambda w: CASE WHEN w = upper(w) AND w <> lower(w) THEN {title('w')} ELSE w END), ' ')")


CLEAN_TRANSACTIONS_CTE = """
clean_transactions AS (
  SELECT CAST(id AS BIGINT) AS id,
         CAST(CAST(date AS TIMESTAMP) AS DATE) AS date,
         CAST(client_id AS INTEGER) AS client_id,
         CAST(card_id AS INTEGER) AS card_id,
         CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2)) AS amount,
         CASE WHEN use_chip IN ('Swipe Transaction', 'Chip Transaction', 'Chip Card Transaction')
              THEN 'In-Store' WHEN use_chip = 'Online Transaction' THEN 'Online'
              ELSE 'Unknown' END AS use_chip,
         CAST(merchant_id AS INTEGER) AS merchant_id,
         CASE WHEN upper(merchant_city) = 'ONLINE' THEN 'N/A' ELSE trim(merchant_city, ' ') END
           AS merchant_city,
         coalesce(merchant_state, 'N/A') AS merchant_state,
         coalesce(split_part(zip, '.', 1), 'N/A') AS zip,
         CAST(mcc AS INTEGER) AS mcc,
         coalesce(errors, 'N/A') AS errors
  FROM txn_extract WHERE id IS NOT NULL
)"""

CLEAN_USERS_CTE = f"""
users_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (CAST(id AS INTEGER) AS id),
           row_number() OVER (PARTITION BY CAST(id AS INTEGER) ORDER BY src_row DESC) AS rn
    FROM user_extract WHERE id IS NOT NULL) WHERE rn = 1
),
clean_users AS (
  SELECT id,
         CAST(year(DATE '{{as_of}}') - {lenient_int('birth_year')}
              - CASE WHEN month(DATE '{{as_of}}') < {lenient_int('birth_month')} THEN 1 ELSE 0 END
              AS INTEGER) AS current_age,
         {lenient_int('retirement_age')} AS retirement_age,
         {lenient_int('birth_year')} AS birth_year,
         {lenient_int('birth_month')} AS birth_month,
         {strip('gender')} AS gender,
         {title_upper_words('address')} AS address,
         TRY_CAST({wide('latitude')} AS DECIMAL(18,2)) AS latitude,
         TRY_CAST({wide('longitude')} AS DECIMAL(18,2)) AS longitude,
         {parse_money('per_capita_income')} AS per_capita_income,
         {parse_money('yearly_income')} AS yearly_income,
         {parse_money('total_debt')} AS total_debt,
         CASE WHEN {lenient_int('credit_score')} BETWEEN 300 AND 850
              THEN {lenient_int('credit_score')} END AS credit_score,
         CAST(trunc(greatest(coalesce({wide('num_credit_cards')}, 0), 0)) AS INTEGER)
           AS num_credit_cards,
         {lookup(strip('employment_status'), 'employment_status')} AS employment_status,
         {lookup(collapse('education_level'), 'education_level')} AS education_level
  FROM users_latest
)"""

CLEAN_CARDS_CTE = f"""
cards_typed AS (
  SELECT * REPLACE (CAST(trunc({wide('id')}) AS INTEGER) AS id,
                    CAST(trunc({wide('client_id')}) AS INTEGER) AS client_id,
                    {int_text('card_number')} AS card_number)
  FROM card_extract WHERE {wide('id')} IS NOT NULL
),
cards_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY card_number ORDER BY src_row DESC) AS rn
    FROM cards_typed) WHERE rn = 1
),
clean_cards AS (
  SELECT id, client_id,
         coalesce({lookup("regexp_replace(card_brand, '" + WS + "+', '', 'g')", 'card_brand')},
                  'Unknown') AS card_brand,
         coalesce({lookup("regexp_replace(card_type, '" + WS + "+', '', 'g')", 'card_type')},
                  'Unknown') AS card_type,
         card_number,
         {month_year('expires')} AS expires,
         CASE WHEN length(cvv_d) < 3 THEN lpad(cvv_d, 3, '0') ELSE cvv_d END AS cvv,
         {yes_no('has_chip')} AS has_chip,
         {lenient_int('num_cards_issued')} AS num_cards_issued,
         {credit_limit('credit_limit')} AS credit_limit,
         {month_year('acct_open_date')} AS acct_open_date,
         {lenient_int('year_pin_last_changed')} AS year_pin_last_changed,
         {yes_no('card_on_dark_web')} AS card_on_dark_web,
         {lookup(strip('issuer_bank_name'), 'issuer_bank_name')} AS issuer_bank_name,
         {lookup(strip('issuer_bank_state'), 'issuer_bank_state')} AS issuer_bank_state,
         {lookup(strip('issuer_bank_type'), 'issuer_bank_type')} AS issuer_bank_type,
         {lookup(strip('issuer_risk_rating'), 'issuer_risk_rating')} AS issuer_risk_rating
  FROM (SELECT *, CAST(CAST(trunc(CAST(nullif(cvv, '') AS DECIMAL(38,6))) AS BIGINT) AS VARCHAR)
                  AS cvv_d FROM cards_latest)
)"""


CLEAN_MCC_CTE = f"""
mcc_numeric AS (
  SELECT * REPLACE (CAST(code_clean AS INTEGER) AS code) FROM (
    SELECT *, {strip("regexp_replace(" + strip("replace(code, '\"', '')") + ", '(?i)mcc', '', 'g')")}
             AS code_clean
    FROM mcc_extract)
  WHERE regexp_full_match(code_clean, '[0-9]+')
),
clean_mcc AS (
  SELECT code,
         replace({title(strip('description'))}, '''S ', '''s ') AS description,
         updated_by
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY src_row) AS rn FROM mcc_numeric)
  WHERE rn = 1
)"""

STAR_CTE = """
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM clean_transactions),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_key,
         CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(week(d) AS INTEGER) AS week_number, CAST(day(d) AS INTEGER) AS day,
         CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         isodow(d) >= 6 AS is_weekend
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM bounds
        WHERE lo IS NOT NULL)
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS customer_key, id AS customer_id,
         gender, birth_year, birth_month, current_age, retirement_age, address, latitude,
         longitude, per_capita_income, yearly_income, total_debt, credit_score,
         num_credit_cards, employment_status, education_level
  FROM clean_users
),
dim_card AS (
  SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, card_number NULLS LAST) AS INTEGER)
           AS card_key,
         id AS card_id, * EXCLUDE (id)
  FROM clean_cards
),
merchant_pairs AS (
  SELECT merchant_id, merchant_city, merchant_state, count(*) AS n
  FROM clean_transactions WHERE merchant_id IS NOT NULL GROUP BY ALL
),
merchant_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC,
                                 merchant_city ASC NULLS LAST, merchant_state ASC NULLS LAST) AS rn
    FROM merchant_pairs) WHERE rn = 1
),
dim_merchant AS (
  SELECT CAST(row_number() OVER (ORDER BY merchant_id) AS INTEGER) AS merchant_key, merchant_id,
         merchant_city, merchant_state
  FROM merchant_best
),
dim_mcc AS (
  SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS mcc_key, code AS mcc_code,
         description
  FROM clean_mcc
),
fact AS (
  SELECT t.id AS transaction_id, d.date_key, c.customer_key, k.card_key, m.merchant_key,
         x.mcc_key, t.amount, coalesce(t.amount < 0, false) AS is_refund, t.use_chip, t.zip,
         t.errors
  FROM clean_transactions t
  LEFT JOIN dim_date d ON t.date = d.full_date
  LEFT JOIN dim_customer c ON t.client_id = c.customer_id
  LEFT JOIN dim_card k ON t.card_id = k.card_id
  LEFT JOIN dim_merchant m ON t.merchant_id = m.merchant_id
  LEFT JOIN dim_mcc x ON t.mcc = x.mcc_code
)"""

WAREHOUSE_CTES = ",".join([CLEAN_TRANSACTIONS_CTE, CLEAN_USERS_CTE, CLEAN_CARDS_CTE,
                           CLEAN_MCC_CTE, STAR_CTE])


def with_warehouse(select: str) -> str:
    return "WITH " + WAREHOUSE_CTES + "\n" + select


GROSS = "coalesce(sum(CASE WHEN NOT is_refund THEN amount END), 0)"
REFUNDED = "coalesce(sum(CASE WHEN is_refund THEN abs(amount) END), 0)"
NET = "sum(amount)"
REFUNDS = "count(*) FILTER (WHERE is_refund)"
SALE_SUM = "sum(CASE WHEN NOT is_refund THEN amount END)"
SALE_N = "count(CASE WHEN NOT is_refund THEN amount END)"
AVG_SALE = mean(SALE_SUM, SALE_N)

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_TRANSACTIONS_CTE + "\nSELECT * FROM clean_transactions"
CLEAN_USERS_SQL = "WITH " + CLEAN_USERS_CTE + "\nSELECT * FROM clean_users"
CLEAN_CARDS_SQL = "WITH " + CLEAN_CARDS_CTE + "\nSELECT * FROM clean_cards"
CLEAN_MCC_SQL = "WITH " + CLEAN_MCC_CTE + "\nSELECT * FROM clean_mcc"

DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = with_warehouse("SELECT * FROM dim_customer")
DIM_CARD_SQL = with_warehouse("SELECT * FROM dim_card")
DIM_MERCHANT_SQL = with_warehouse("SELECT * FROM dim_merchant")
DIM_MCC_SQL = with_warehouse("SELECT * FROM dim_mcc")

FINANCE_MONTHLY_SQL = with_warehouse(f"""
SELECT year, month, month_name, count(*) AS total_transactions,
       CAST({GROSS} AS DECIMAL(28,2)) AS gross_revenue,
       CAST({REFUNDED} AS DECIMAL(28,2)) AS total_refund_amount,
       CAST({NET} AS DECIMAL(28,2)) AS net_revenue,
       {REFUNDS} AS refund_count,
       {pct(REFUNDS, 'count(*)')} AS refund_rate_pct
FROM fact JOIN dim_date USING (date_key)
GROUP BY year, month, month_name ORDER BY year, month""")

FINANCE_BY_STATE_SQL = with_warehouse(f"""
SELECT *, {pct('net_revenue', 'sum(net_revenue) OVER ()')} AS pct_of_total_revenue FROM (
  SELECT merchant_state, count(*) AS total_transactions,
         CAST({GROSS} AS DECIMAL(28,2)) AS gross_revenue,
         CAST({NET} AS DECIMAL(28,2)) AS net_revenue, {REFUNDS} AS refund_count
  FROM fact JOIN dim_merchant USING (merchant_key)
  WHERE merchant_state <> 'N/A' GROUP BY merchant_state)
ORDER BY net_revenue DESC""")

FINANCE_BY_CATEGORY_SQL = with_warehouse(f"""
SELECT mcc_code, description AS category, count(*) AS total_transactions,
       CAST({GROSS} AS DECIMAL(28,2)) AS gross_revenue,
       CAST({NET} AS DECIMAL(28,2)) AS net_revenue,
       {AVG_SALE} AS avg_transaction_amount
FROM fact JOIN dim_mcc USING (mcc_key)
GROUP BY mcc_code, description ORDER BY net_revenue DESC""")

CUSTOMER_LTV_SQL = with_warehouse(f"""
SELECT customer_id, gender, current_age, employment_status, education_level, yearly_income,
       total_debt, credit_score, count(*) AS total_transactions,
       CAST({GROSS} AS DECIMAL(28,2)) AS lifetime_spend,
       CAST({REFUNDED} AS DECIMAL(28,2)) AS total_refunded,
       {AVG_SALE} AS avg_transaction_amount,
       min(full_date) AS first_transaction_date, max(full_date) AS last_transaction_date
FROM fact JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
GROUP BY ALL ORDER BY lifetime_spend DESC""")

CUSTOMER_CHANNEL_SQL = with_warehouse(f"""
SELECT customer_id,
       count(*) FILTER (WHERE use_chip = 'Online') AS online_transactions,
       count(*) FILTER (WHERE use_chip = 'In-Store') AS instore_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE use_chip = 'Online'), 0) AS DECIMAL(28,2))
         AS online_spend,
       CAST(coalesce(sum(amount) FILTER (WHERE use_chip = 'In-Store'), 0) AS DECIMAL(28,2))
         AS instore_spend,
       {pct("count(*) FILTER (WHERE use_chip = 'Online')", 'count(*)')} AS online_pct,
       {pct("count(*) FILTER (WHERE use_chip = 'In-Store')", 'count(*)')} AS instore_pct
FROM fact JOIN dim_customer USING (customer_key)
GROUP BY customer_id ORDER BY online_pct DESC""")

CUSTOMER_CARDS_SQL = with_warehouse(f"""
SELECT c.customer_id, count(k.card_key) AS total_cards,
       count(*) FILTER (WHERE k.has_chip) AS cards_with_chip,
       count(*) FILTER (WHERE k.card_on_dark_web) AS dark_web_cards,
       {mean('sum(k.credit_limit)', 'count(k.credit_limit)')} AS avg_credit_limit,
       CAST(sum(k.credit_limit) AS DECIMAL(28,2)) AS total_credit_limit,
       count(*) FILTER (WHERE k.card_type = 'Credit') AS credit_cards,
       count(*) FILTER (WHERE k.card_type = 'Debit') AS debit_cards,
       count(*) FILTER (WHERE k.card_type = 'Debit (Prepaid)') AS prepaid_cards
FROM dim_customer c LEFT JOIN dim_card k ON c.customer_id = k.client_id
GROUP BY c.customer_id ORDER BY total_cards DESC""")

CUSTOMER_SPEND_STATS_SQL = with_warehouse("""
SELECT customer_key, count(amount) AS sales, avg(CAST(amount AS DOUBLE)) AS avg_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS std_amount
FROM fact WHERE NOT is_refund GROUP BY customer_key""")

MERCHANT_PERFORMANCE_SQL = with_warehouse(f"""
SELECT merchant_id, merchant_city, merchant_state, description AS category,
       count(*) AS total_transactions, CAST({GROSS} AS DECIMAL(28,2)) AS gross_revenue,
       CAST({NET} AS DECIMAL(28,2)) AS net_revenue, {REFUNDS} AS refund_count,
       {AVG_SALE} AS avg_transaction_amount
FROM fact JOIN dim_merchant USING (merchant_key) LEFT JOIN dim_mcc USING (mcc_key)
GROUP BY ALL ORDER BY total_transactions DESC""")

INDUSTRY_GROWTH_SQL = with_warehouse(f"""
, yearly AS (
  SELECT mcc_code, description AS category, year, count(*) AS total_transactions,
         CAST({NET} AS DECIMAL(28,2)) AS net_revenue
  FROM fact JOIN dim_mcc USING (mcc_key) JOIN dim_date USING (date_key) GROUP BY ALL)
SELECT y.*, p.net_revenue AS prior_year_revenue,
       {pct('y.net_revenue - p.net_revenue', 'p.net_revenue')} AS yoy_growth_pct
FROM yearly y LEFT JOIN yearly p ON p.mcc_code = y.mcc_code AND p.year = y.year - 1
ORDER BY yoy_growth_pct DESC NULLS LAST""")

MERCHANT_ERRORS_SQL = with_warehouse(f"""
SELECT merchant_id, merchant_city, merchant_state, count(*) AS total_transactions,
       count(*) FILTER (WHERE errors <> 'N/A') AS error_count,
       {pct("count(*) FILTER (WHERE errors <> 'N/A')", 'count(*)')} AS error_rate_pct,
       array_to_string(list_sort(list_distinct(list(errors) FILTER (WHERE errors <> 'N/A'))), ', ')
         AS error_types
FROM fact JOIN dim_merchant USING (merchant_key)
GROUP BY ALL HAVING count(*) FILTER (WHERE errors <> 'N/A') > 0
ORDER BY error_rate_pct DESC""")

REVENUE_BY_GEOGRAPHY_SQL = with_warehouse(f"""
SELECT merchant_state, merchant_city, count(*) AS total_transactions,
       CAST({GROSS} AS DECIMAL(28,2)) AS gross_revenue, CAST({NET} AS DECIMAL(28,2)) AS net_revenue,
       {AVG_SALE} AS avg_transaction_amount, {REFUNDS} AS refund_count
FROM fact JOIN dim_merchant USING (merchant_key)
WHERE merchant_state <> 'N/A' GROUP BY ALL ORDER BY net_revenue DESC""")

#: Queries with a reference statement here, by name.
ORACLE_NAMES = [
    "clean_transactions", "clean_users", "clean_cards", "clean_mcc",
    "dim_date", "dim_customer", "dim_card", "dim_merchant", "dim_mcc",
    "finance_monthly", "finance_by_state", "finance_by_category", "customer_ltv",
    "customer_channel", "customer_cards", "customer_spend_stats", "merchant_performance",
    "industry_growth", "merchant_errors", "revenue_by_geography",
]
