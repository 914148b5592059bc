"""Result SQL (DuckDB) for the source-corpus jobs, over the raw ``java_files`` table."""

from __future__ import annotations

from shardwise.plans.sql_fragments import file_lines, prefixes, statement_name

SOURCE_LINES_SQL = f"SELECT file_id, line_no, line FROM ({file_lines()})"

PACKAGE_LINES_SQL = f"SELECT file_id, line_no, line FROM ({file_lines()}) WHERE starts_with(line, 'package')"

TODO_LINES_SQL = f"SELECT file_id, line_no, line FROM ({file_lines()}) WHERE contains(line, 'TODO')"

IMPORT_LINES_SQL = f"SELECT file_id, line_no, line FROM ({file_lines()}) WHERE starts_with(line, 'import')"

IMPORT_LINE_TEXT_SQL = f"SELECT line FROM ({IMPORT_LINES_SQL})"

IMPORT_NAMES_SQL = f"""
SELECT file_id, line_no, name FROM (
  SELECT file_id, line_no, {statement_name('line', 'import')} AS name FROM ({file_lines()})
) WHERE name IS NOT NULL"""

IMPORT_PREFIXES_SQL = f"""
SELECT file_id, line_no, unnest({prefixes('name')}) AS package FROM ({IMPORT_NAMES_SQL})"""

PACKAGE_USES_SQL = f"SELECT package, count(*) AS uses FROM ({IMPORT_PREFIXES_SQL}) GROUP BY package"


def _top_packages(k: int) -> str:
    return f"""
SELECT package, uses, row_number() OVER (ORDER BY uses DESC, package)::INT AS rank
FROM ({PACKAGE_USES_SQL}) ORDER BY uses DESC, package LIMIT {k}"""


TOP5_PACKAGES_SQL = _top_packages(5)
TOP1000_PACKAGES_SQL = _top_packages(1000)

FILE_MARKERS_SQL = f"""
SELECT file_id, {statement_name('list_filter(lines, lambda l: starts_with(l, \'package\'))[-1]', 'package')} AS package,
       len(list_filter(lines, lambda l: contains(l, 'TODO') OR contains(l, 'FIXME')))::BIGINT AS markers
FROM (SELECT file_id, list(line ORDER BY line_no) AS lines FROM ({file_lines()}) GROUP BY file_id)
WHERE package IS NOT NULL"""

PACKAGE_HELP_SQL = f"""
SELECT package, help FROM (
  SELECT prefix AS package, sum(markers)::BIGINT AS help
  FROM (SELECT unnest({prefixes('package')}) AS prefix, markers FROM ({FILE_MARKERS_SQL}))
  GROUP BY prefix
) WHERE help > 0"""

ALL_PACKAGE_SCORES_SQL = f"""
SELECT package, uses, help, ln(help) * ln(uses) AS score
FROM ({PACKAGE_HELP_SQL}) JOIN ({PACKAGE_USES_SQL}) USING (package)
WHERE ln(help) * ln(uses) > 0"""

POPULAR_PACKAGE_SCORES_SQL = f"""
SELECT package, ln(help) * ln(uses) AS score
FROM ({PACKAGE_HELP_SQL}) JOIN ({TOP1000_PACKAGES_SQL}) USING (package)
WHERE ln(help) * ln(uses) > 0"""

FIRST_FILES_SQL = "SELECT file_id, content FROM java_files ORDER BY file_id LIMIT 3000"

CORPUS_CONTENT_SQL = "SELECT content FROM java_files"

CALIFORNIA_LINES_SQL = "SELECT file_name, line_no, line FROM wine_csv WHERE contains(line, 'California')"
