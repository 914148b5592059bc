"""DuckDB SQL fragments shared by the result SQL of the jobs.

Each result query restates, in plain SQL over the raw tables, what one
job returns; tests run it in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it, in RE2 syntax.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def int_of(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^{WS}*[+-]?[0-9]+{WS}*$') THEN TRY_CAST({strip(x)} AS BIGINT) END)"


def num_of(x: str) -> str:
    s = f"lower({strip(x)})"
    pattern = rf"^{WS}*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)){WS}*$"
    return (
        f"(CASE WHEN regexp_matches({x}, '{pattern}') THEN CASE"
        f" WHEN regexp_matches({s}, '^[+-]?nan$') THEN 'nan'::DOUBLE"
        f" WHEN regexp_matches({s}, '^-inf') THEN '-inf'::DOUBLE"
        rf" WHEN regexp_matches({s}, '^\+?inf') THEN 'inf'::DOUBLE"
        f" ELSE TRY_CAST({strip(x)} AS DOUBLE) END END)"
    )


def datetime_of(x: str) -> str:
    """``Y-M-D H:M:S.F`` with 1-6 fraction digits as a TIMESTAMP, or NULL."""
    pattern = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})$"

    def part(i: int) -> str:
        return f"regexp_extract({x}, '{pattern}', {i})"

    text = (
        f"{part(1)} || '-' || lpad({part(2)}, 2, '0') || '-' || lpad({part(3)}, 2, '0') || ' ' || "
        f"lpad({part(4)}, 2, '0') || ':' || lpad({part(5)}, 2, '0') || ':' || lpad({part(6)}, 2, '0') || '.' || "
        f"rpad({part(7)}, 6, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({x}, '{pattern}') AND {part(1)}::INT >= 1 AND {part(4)}::INT < 24 "
        f"AND {part(5)}::INT < 60 AND {part(6)}::INT < 60 THEN TRY_CAST({text} AS TIMESTAMP) END)"
    )


def csv_fields(x: str) -> str:
    """Python csv.reader field values of a line, as a list; an empty line gives []."""
    token = r""",("[^"]*(?:""[^"]*)*(?:"[^,]*)?|[^,]*)"""
    unquote = (
        """CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '(?s)^"((?:[^"]|"")*)', 1), '""', '"')"""
        """ || regexp_extract(r, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1) ELSE r END"""
    )
    return (
        f"(CASE WHEN {x} = '' THEN []::VARCHAR[] ELSE "
        f"list_transform(regexp_extract_all(',' || {x}, '{token}', 1), lambda r: {unquote}) END)"
    )


def file_lines(table: str = "java_files") -> str:
    """``file_id, line_no, line`` for every line of every file."""
    return f"""
    SELECT file_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
    FROM (
      SELECT file_id,
             CASE WHEN ends_with(content, chr(10)) THEN pieces[1:len(pieces) - 1] ELSE pieces END AS lines
      FROM (SELECT file_id, content, regexp_split_to_array(content, '\\r?\\n') AS pieces
            FROM {table} WHERE content IS NOT NULL)
    )"""


def prefixes(name: str) -> str:
    """All package prefixes of a dotted name as a list, the name last."""
    parts = f"string_split({name}, '.')"
    return (
        f"(CASE WHEN starts_with({name}, '.') OR position('.' IN {name}) = 0 THEN [{name}] ELSE "
        f"list_concat(list_transform(range(1, len({parts})), lambda i: array_to_string({parts}[1:i], '.')), [{name}]) END)"
    )


def statement_name(line: str, keyword: str) -> str:
    raw = f"regexp_extract({line}, '(?s)^{keyword}([^;]+);', 1)"
    return f"(CASE WHEN starts_with({line}, '{keyword}') AND {raw} <> '' THEN {strip(raw)} END)"


def till_fields(table: str = "sales_tsv") -> str:
    """Till lines split at every tab, with the positional fields and the integer quantity."""
    return f"""
    SELECT file_name, line_no, len(fields)::INT AS n_fields, fields[1] AS product_id,
           fields[3] AS product_name, fields[-1] AS last_field, {int_of('fields[-1]')} AS quantity
    FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS fields FROM {table})"""


def counted_till(table: str = "sales_tsv") -> str:
    return f"SELECT * FROM ({till_fields(table)}) WHERE n_fields >= 3 AND quantity IS NOT NULL"


def offer_ids(table: str = "offers_tsv") -> str:
    return f"SELECT DISTINCT split_part(line, chr(9), 1) AS product_id FROM {table}"


def revenue_lines(exact: bool) -> str:
    test = "len(fields) = 4" if exact else "len(fields) >= 4"
    return f"""
    SELECT file_name, line_no, product_name, units * price AS revenue FROM (
      SELECT file_name, line_no, fields[2] AS product_name, {num_of('fields[3]')} AS units,
             {num_of('fields[4]')} AS price
      FROM (SELECT file_name, line_no, string_split(line, ',') AS fields FROM sales_csv) WHERE {test}
    ) WHERE units IS NOT NULL AND price IS NOT NULL"""


def tagged_wine() -> str:
    return f"""
    SELECT file_name, line_no, line, n_fields, id, winery, variety, province, country, points, price,
           CASE WHEN n_fields < 7 THEN 'short' WHEN id IS NULL THEN 'id' WHEN points IS NULL THEN 'points'
                WHEN price IS NULL THEN 'price' END AS reason
    FROM (
      SELECT file_name, line_no, line, len(f) AS n_fields, {int_of('f[1]')} AS id, f[2] AS winery, f[3] AS variety,
             f[4] AS province, f[5] AS country, {int_of('f[6]')} AS points,
             CASE WHEN f[7] = '' THEN 0.0::DOUBLE ELSE {num_of('f[7]')} END AS price
      FROM (SELECT file_name, line_no, line, {csv_fields('line')} AS f FROM wine_csv WHERE line_no > 1)
    )"""


def tagged_sales() -> str:
    return f"""
    SELECT file_name, line_no, line, n_fields, time_stamp, product_name, units_sold, retail_price,
           CASE WHEN n_fields < 4 THEN 'short' WHEN time_stamp IS NULL THEN 'time_stamp'
                WHEN units_sold IS NULL THEN 'units_sold' WHEN retail_price IS NULL THEN 'retail_price' END AS reason
    FROM (
      SELECT file_name, line_no, line, len(f) AS n_fields, {datetime_of('f[1]')} AS time_stamp, f[2] AS product_name,
             {int_of('f[3]')} AS units_sold, {num_of('f[4]')} AS retail_price
      FROM (SELECT file_name, line_no, line, {csv_fields('line')} AS f FROM sales_csv WHERE line_no > 1)
    )"""


def embedded_time(line: str) -> str:
    """The first embedded ``YYYY-MM-DD HH:MM:SS?ffffff`` of a line as a UTC TIMESTAMP cut to seconds, or NULL."""
    pattern = r"(?s)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}).[0-9]{6}"
    found = f"regexp_extract({line}, '{pattern}', 1)"
    return (
        f"(CASE WHEN {found} <> '' AND substr({found}, 12, 2)::INT < 24 AND substr({found}, 18, 2)::INT < 60 "
        f"AND substr({found}, 1, 4)::INT >= 1 THEN TRY_CAST({found} AS TIMESTAMP) END)"
    )


def sliding_windows(source: str, ts: str, keys: str = "") -> str:
    """Each row of ``source`` once per one-hour window sliding every 30 minutes: adds window_start, window_end."""
    half_hour = 1800 * 1000000
    start = f"make_timestamp(({half_hour}::BIGINT * floor(epoch_us({ts}) / {half_hour}))::BIGINT)"
    lead = f"{keys}, " if keys else ""
    return f"""
    SELECT {lead}w AS window_start, w + INTERVAL 1 HOUR AS window_end FROM (
      SELECT {lead}{start} AS w FROM ({source})
      UNION ALL
      SELECT {lead}{start} - INTERVAL 30 MINUTE AS w FROM ({source})
    )"""


def parsed_messages() -> str:
    """First deliveries with their records (JSON) and whether the message is accepted."""
    record_ok = (
        "json_type(r) = 'OBJECT' AND json_type(r, '$.product_name') = 'VARCHAR' "
        "AND json_type(r, '$.units_sold') IN ('BIGINT', 'UBIGINT') "
        "AND TRY_CAST(json_extract_string(r, '$.units_sold') AS BIGINT) IS NOT NULL"
    )
    return f"""
    SELECT message_id, publish_time, payload, records,
           COALESCE(len(records) > 0 AND list_bool_and(list_transform(records, lambda r: {record_ok})), false) AS accepted
    FROM (
      SELECT message_id, publish_time, payload,
             CASE WHEN NOT json_valid(payload) THEN NULL
                  WHEN json_type(payload) = 'OBJECT' THEN [payload::JSON]
                  WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END AS records
      FROM (SELECT DISTINCT ON (message_id) message_id, publish_time, payload FROM sale_messages)
    )"""


def accepted_records() -> str:
    return f"""
    SELECT message_id, (generate_subscripts(records, 1) - 1)::INT AS item, publish_time,
           json_extract_string(unnest(records), '$.product_name') AS product_name,
           TRY_CAST(json_extract_string(unnest(records), '$.units_sold') AS BIGINT) AS units_sold
    FROM ({parsed_messages()}) WHERE accepted"""
