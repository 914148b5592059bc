"""Result SQL (DuckDB) for the event-time jobs whose results do not depend on the clock."""

from __future__ import annotations

from shardwise.plans.sql_fragments import accepted_records, embedded_time, parsed_messages, sliding_windows

_TIMED_TILL = f"""
SELECT product_id, event_time FROM (
  SELECT split_part(line, chr(9), 1) AS product_id, {embedded_time('line')} AS event_time FROM sales_tsv
) WHERE event_time IS NOT NULL"""

TILL_LINES_PER_PRODUCT_HOUR_SQL = f"""
SELECT product_id, window_start, window_end, count(*) AS sales
FROM ({sliding_windows(_TIMED_TILL, 'event_time', 'product_id')}) GROUP BY ALL"""

MESSAGES_PER_HOUR_SQL = f"""
SELECT window_start, window_end, count(*) AS messages
FROM ({sliding_windows('SELECT publish_time FROM sale_messages', 'publish_time')}) GROUP BY ALL"""

DISTINCT_MESSAGES_PER_HOUR_SQL = f"""
SELECT window_start, window_end, count(*) AS messages
FROM ({sliding_windows('SELECT DISTINCT message_id, publish_time FROM sale_messages', 'publish_time')}) GROUP BY ALL"""

MESSAGE_RECORDS_SQL = accepted_records()

REJECTED_MESSAGES_SQL = f"SELECT message_id, publish_time, payload FROM ({parsed_messages()}) WHERE NOT accepted"

UNITS_PER_MESSAGE_PRODUCT_SQL = f"""
SELECT product_name, sum(units_sold)::BIGINT AS units, count(DISTINCT message_id) AS messages
FROM ({MESSAGE_RECORDS_SQL}) GROUP BY product_name"""

UNITS_PER_HOUR_SQL = f"""
SELECT window_start, window_end, sum(units_sold)::BIGINT AS units, count(*) AS records
FROM ({sliding_windows(f'SELECT publish_time, units_sold FROM ({MESSAGE_RECORDS_SQL})', 'publish_time', 'units_sold')})
GROUP BY window_start, window_end"""
