"""Result SQL (DuckDB) for the ETL jobs, over ``wine_csv`` and ``sales_csv``."""

from __future__ import annotations

from shardwise.plans.sql_fragments import csv_fields, num_of, tagged_sales, tagged_wine

WINE_DATA_LINES_SQL = "SELECT file_name, line_no, line FROM wine_csv WHERE line_no > 1"

VALID_WINES_SQL = f"""
SELECT file_name, line_no, id, winery, variety, province, country, points, price
FROM ({tagged_wine()}) WHERE reason IS NULL"""

WINE_VERDICTS_SQL = f"""
SELECT file_name, line_no, line, reason IS NULL AS valid, reason FROM ({tagged_wine()})"""

WINE_REJECTED_LINES_SQL = f"SELECT line FROM ({tagged_wine()}) WHERE reason IS NOT NULL"

WINE_CSV_ROWS_SQL = f"SELECT id, winery, variety, province, country, points, price FROM ({VALID_WINES_SQL})"

WINE_TABLE_SQL = f"""
SELECT id::INT AS id, nullif(winery, '') AS winery, nullif(variety, '') AS variety,
       nullif(province, '') AS province, nullif(country, '') AS country, points::INT AS points,
       price::DECIMAL(20,6) AS price
FROM ({VALID_WINES_SQL})"""

WINE_PRICE_DEFAULTS_SQL = f"""
SELECT file_name, line_no, f[7] AS price_text,
       CASE WHEN f[7] = '' THEN 0.0::DOUBLE ELSE {num_of('f[7]')} END AS price, f[7] = '' AS defaulted
FROM (SELECT file_name, line_no, {csv_fields('line')} AS f FROM wine_csv WHERE line_no > 1)
WHERE len(f) >= 7"""

VALID_SALES_SQL = f"""
SELECT file_name, line_no, time_stamp, product_name, units_sold, retail_price
FROM ({tagged_sales()}) WHERE reason IS NULL"""

TYPED_SALES_SQL = f"""
SELECT file_name, line_no, n_fields::INT AS n_fields, time_stamp, product_name, units_sold, retail_price
FROM ({tagged_sales()})"""

SALES_TABLE_ROWS_SQL = f"""
SELECT time_stamp::DATE AS sale_date, nullif(product_name, '') AS product_name, units_sold::INT AS units_sold,
       retail_price::DECIMAL(20,6) AS retail_price
FROM ({VALID_SALES_SQL})"""

UNITS_PER_PRODUCT_SQL = f"""
SELECT product_name, sum(units_sold)::BIGINT AS units, count(*) AS rows FROM ({VALID_SALES_SQL}) GROUP BY product_name"""

WEEKLY_PRODUCT_REVENUE_SQL = f"""
SELECT date_trunc('week', time_stamp)::DATE AS week_start, product_name, sum(units_sold)::BIGINT AS units,
       sum(units_sold::DOUBLE * retail_price) AS revenue, count(*) AS rows
FROM ({VALID_SALES_SQL}) GROUP BY 1, 2"""

WINES_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS wines, count(DISTINCT winery) AS wineries, avg(points::DOUBLE) AS avg_points
FROM ({VALID_WINES_SQL}) GROUP BY country"""

TOP10_WINES_SQL = f"""
SELECT row_number() OVER (ORDER BY price DESC, id, file_name, line_no)::INT AS rank, id, winery, country, points, price
FROM ({VALID_WINES_SQL}) ORDER BY price DESC, id, file_name, line_no LIMIT 10"""


def _line_counts(tagged: str, dataset: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
FROM ({tagged})"""


LINE_COUNTS_SQL = f"{_line_counts(tagged_wine(), 'wine')} UNION ALL {_line_counts(tagged_sales(), 'sales')}"


def _file_counts(table: str, tagged: str, dataset: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, f.file_name, count(t.line_no) AS data_lines,
       count(t.line_no) FILTER (WHERE t.reason IS NULL) AS valid_rows,
       count(t.line_no) FILTER (WHERE t.reason IS NOT NULL) AS rejected_rows
FROM (SELECT DISTINCT file_name FROM {table}) f LEFT JOIN ({tagged}) t USING (file_name)
GROUP BY f.file_name"""


FILE_COUNTS_SQL = (
    f"{_file_counts('wine_csv', tagged_wine(), 'wine')} UNION ALL "
    f"{_file_counts('sales_csv', tagged_sales(), 'sales')}"
)


REJECT_REASONS_SQL = f"""
SELECT 'wine' AS dataset, file_name, reason, count(*) AS rejected_lines FROM ({tagged_wine()})
WHERE reason IS NOT NULL GROUP BY file_name, reason
UNION ALL
SELECT 'sales' AS dataset, file_name, reason, count(*) AS rejected_lines FROM ({tagged_sales()})
WHERE reason IS NOT NULL GROUP BY file_name, reason"""
