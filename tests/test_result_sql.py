"""Every job with result SQL returns exactly what its SQL states, over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from shardwise.plans import corpus, corpus_sql, etl, etl_sql, events, events_sql, retail, retail_sql
from shardwise.streaming import messages
from tests.comparison import differences, duck_rows

CASES = [
    (corpus.search_lines_prefix, corpus_sql.IMPORT_LINES_SQL),
    (corpus.search_lines_contains, corpus_sql.CALIFORNIA_LINES_SQL),
    (corpus.popular_packages, corpus_sql.TOP5_PACKAGES_SQL),
    (corpus.packages_needing_help, corpus_sql.POPULAR_PACKAGE_SCORES_SQL),
    (corpus.scan_text, corpus_sql.SOURCE_LINES_SQL),
    (corpus.filter_prefix, corpus_sql.PACKAGE_LINES_SQL),
    (corpus.filter_contains, corpus_sql.TODO_LINES_SQL),
    (corpus.extract_imports, corpus_sql.IMPORT_NAMES_SQL),
    (corpus.expand_hierarchy, corpus_sql.IMPORT_PREFIXES_SQL),
    (corpus.count_marker_lines, corpus_sql.FILE_MARKERS_SQL),
    (corpus.help_per_package, corpus_sql.PACKAGE_HELP_SQL),
    (corpus.lookup_join_score, corpus_sql.ALL_PACKAGE_SCORES_SQL),
    (corpus.limit_input, corpus_sql.FIRST_FILES_SQL),
    (corpus.package_use_counts, corpus_sql.PACKAGE_USES_SQL),
    (corpus.popular_packages_top, corpus_sql.TOP1000_PACKAGES_SQL),
    (corpus.scan_corpus_query, corpus_sql.CORPUS_CONTENT_SQL),
    (corpus.write_text_round_trip, corpus_sql.IMPORT_LINE_TEXT_SQL),
    (corpus.write_single_file, corpus_sql.POPULAR_PACKAGE_SCORES_SQL),
    (etl.wine_catalog_etl, etl_sql.VALID_WINES_SQL),
    (etl.sales_etl, etl_sql.VALID_SALES_SQL),
    (etl.combined_etl, etl_sql.LINE_COUNTS_SQL),
    (etl.wine_etl_rerun, etl_sql.WINE_TABLE_SQL),
    (etl.reject_summary, etl_sql.FILE_COUNTS_SQL),
    (etl.reject_reasons, etl_sql.REJECT_REASONS_SQL),
    (etl.scan_sharded_csv, etl_sql.WINE_DATA_LINES_SQL),
    (etl.typed_ingest, etl_sql.TYPED_SALES_SQL),
    (etl.quarantine_invalid, etl_sql.WINE_VERDICTS_SQL),
    (etl.default_empty, etl_sql.WINE_PRICE_DEFAULTS_SQL),
    (etl.conform_to_table, etl_sql.SALES_TABLE_ROWS_SQL),
    (etl.units_per_product, etl_sql.UNITS_PER_PRODUCT_SQL),
    (etl.most_expensive_wines, etl_sql.TOP10_WINES_SQL),
    (etl.weekly_product_revenue, etl_sql.WEEKLY_PRODUCT_REVENUE_SQL),
    (etl.wine_count_by_country, etl_sql.WINES_PER_COUNTRY_SQL),
    (etl.write_csv_round_trip, etl_sql.WINE_CSV_ROWS_SQL),
    (etl.write_rejects_round_trip, etl_sql.WINE_REJECTED_LINES_SQL),
    (etl.replace_catalog_table, etl_sql.WINE_TABLE_SQL),
    (events.sliding_window_count, events_sql.MESSAGES_PER_HOUR_SQL),
    (events.hourly_sales_by_product, events_sql.TILL_LINES_PER_PRODUCT_HOUR_SQL),
    (events.hourly_message_units, events_sql.UNITS_PER_HOUR_SQL),
    (messages.stream_json_to_table, events_sql.MESSAGE_RECORDS_SQL),
    (messages.stream_message_rejects, events_sql.REJECTED_MESSAGES_SQL),
    (messages.stream_units_by_product, events_sql.UNITS_PER_MESSAGE_PRODUCT_SQL),
    (messages.stream_sliding_window_count, events_sql.DISTINCT_MESSAGES_PER_HOUR_SQL),
    (retail.product_revenue, retail_sql.PRODUCT_REVENUE_SQL),
    (retail.top_products, retail_sql.TOP10_PRODUCTS_SQL),
    (retail.format_report, retail_sql.REVENUE_REPORT_LINES_SQL),
    (retail.line_revenue, retail_sql.LINE_REVENUE_SQL),
    (retail.top_and_poor_sellers, retail_sql.TIER_NAMES_SQL),
    (retail.top_sellers_on_offer, retail_sql.TOP_SELLER_NAMES_ON_OFFER_SQL),
    (retail.scan_delimited, retail_sql.TILL_FIELDS_SQL),
    (retail.filter_top_sellers, retail_sql.TOP_SELLER_LINES_SQL),
    (retail.split_sales_tiers, retail_sql.TIERED_LINES_SQL),
    (retail.semi_join_offers, retail_sql.TOP_SELLERS_ON_OFFER_SQL),
    (retail.count_by_key, retail_sql.LINES_PER_PRODUCT_ID_SQL),
    (retail.poor_sellers_on_offer, retail_sql.POOR_SELLERS_ON_OFFER_SQL),
    (retail.offers_per_type, retail_sql.OFFERS_PER_TYPE_SQL),
    (retail.top_tier_counts, retail_sql.TOP_TIER_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_result_sql(spark, tables, job, sql):
    result = job(spark, tables)
    columns, expected = duck_rows(tables, sql)
    assert result.columns == columns
    only_spark, only_sql = differences([tuple(r) for r in result.collect()], expected)
    assert not only_spark and not only_sql, (list(only_spark.items())[:5], list(only_sql.items())[:5])


@pytest.mark.parametrize("job,sql", [
    (etl.wine_catalog_etl, etl_sql.VALID_WINES_SQL),
    (messages.stream_json_to_table, events_sql.MESSAGE_RECORDS_SQL),
    (retail.top_sellers_on_offer, retail_sql.TOP_SELLER_NAMES_ON_OFFER_SQL),
    (corpus.packages_needing_help, corpus_sql.POPULAR_PACKAGE_SCORES_SQL),
], ids=["wine_etl", "message_ingest", "offers", "help_score"])
def test_job_matches_result_sql_on_odd_tables(spark, data_root, job, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    result = job(spark, odd)
    _, expected = duck_rows(odd, sql)
    only_spark, only_sql = differences([tuple(r) for r in result.collect()], expected)
    assert not only_spark and not only_sql
