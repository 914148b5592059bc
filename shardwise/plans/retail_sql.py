"""Result SQL (DuckDB) for the retail jobs, over ``sales_csv``, ``sales_tsv`` and ``offers_tsv``."""

from __future__ import annotations

from shardwise.plans.sql_fragments import WS, counted_till, offer_ids, revenue_lines, till_fields

LINE_REVENUE_SQL = f"SELECT file_name, line_no, product_name, revenue FROM ({revenue_lines(True)})"

PRODUCT_REVENUE_SQL = f"""
SELECT product_name, sum(revenue) AS revenue FROM ({revenue_lines(False)}) GROUP BY product_name"""

TOP10_PRODUCTS_SQL = f"""
SELECT product_name, revenue, row_number() OVER (ORDER BY revenue DESC, product_name)::INT AS rank
FROM (SELECT product_name, sum(revenue) AS revenue FROM ({revenue_lines(True)}) GROUP BY product_name)
ORDER BY revenue DESC, product_name LIMIT 10"""

_safe_name = (
    "CASE WHEN contains(product_name, ',') OR contains(product_name, '\"') "
    f"OR regexp_matches(product_name, '^{WS}|{WS}$') "
    "THEN '\"' || replace(product_name, '\"', '\"\"') || '\"' ELSE product_name END"
)
REVENUE_REPORT_LINES_SQL = f"SELECT {_safe_name} || ',' || printf('%.2f', revenue) AS line FROM ({PRODUCT_REVENUE_SQL})"

TILL_FIELDS_SQL = f"SELECT * FROM ({till_fields()})"

TOP_SELLER_LINES_SQL = f"""
SELECT file_name, line_no, product_id, product_name FROM ({counted_till()}) WHERE quantity >= 90"""

TIERED_LINES_SQL = f"""
SELECT file_name, line_no, CASE WHEN quantity >= 90 THEN 'top' ELSE 'poor' END AS tier, product_name
FROM ({counted_till()}) WHERE quantity >= 90 OR quantity < 5"""

TIER_NAMES_SQL = f"SELECT tier, product_name FROM ({TIERED_LINES_SQL})"

TOP_SELLERS_ON_OFFER_SQL = f"""
SELECT file_name, line_no, product_id, product_name FROM ({TOP_SELLER_LINES_SQL})
WHERE product_id IN ({offer_ids()})"""

TOP_SELLER_NAMES_ON_OFFER_SQL = f"SELECT product_name FROM ({TOP_SELLERS_ON_OFFER_SQL})"

LINES_PER_PRODUCT_ID_SQL = """
SELECT split_part(line, chr(9), 1) AS product_id, count(*) AS lines FROM sales_tsv GROUP BY 1"""

POOR_SELLERS_ON_OFFER_SQL = f"""
SELECT product_id, count(*) AS poor_lines FROM ({counted_till()})
WHERE quantity < 5 AND product_id IN ({offer_ids()}) GROUP BY product_id"""

OFFERS_PER_TYPE_SQL = """
SELECT f[2] AS offer_type, count(*) AS offers, count(DISTINCT f[1]) AS products
FROM (SELECT string_split(line, chr(9)) AS f FROM offers_tsv) WHERE len(f) >= 2 GROUP BY f[2]"""

TOP_TIER_COUNTS_SQL = f"""
SELECT product_id, count(*) AS top_lines, sum(quantity)::BIGINT AS top_quantity
FROM ({counted_till()}) WHERE quantity >= 90 GROUP BY product_id"""
