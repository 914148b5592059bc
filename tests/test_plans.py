"""Physical plans: Python only where Spark has no built-in, bounded top-k, filters in the scan."""

from __future__ import annotations

import pytest

from shardwise.plans import corpus, etl, events, retail
from shardwise.streaming import messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    etl.typed_ingest, etl.quarantine_invalid, etl.units_per_product, etl.weekly_product_revenue,
    retail.line_revenue, retail.semi_join_offers, retail.poor_sellers_on_offer, retail.top_tier_counts,
    corpus.package_use_counts, corpus.help_per_package, corpus.lookup_join_score, corpus.count_marker_lines,
    events.hourly_sales_by_product, events.approx_distinct_products_hourly, events.sliding_window_count,
    events.hourly_message_units,
], ids=lambda job: job.__name__)
def test_no_python_in_the_plan(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_python_only_for_folding(spark, tables):
    plan = _plan(retail.published_revenue(spark, tables))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [corpus.popular_packages_top, etl.most_expensive_wines, corpus.limit_input],
                         ids=lambda job: job.__name__)
def test_top_k_takes_ordered_without_a_full_sort(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_header_filter_reaches_the_scan(spark, tables):
    plan = _plan(etl.scan_sharded_csv(spark, tables))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan


def test_term_filter_reaches_the_scan(spark, tables):
    from shardwise.operators.corpus import lines_containing

    plan = _plan(lines_containing(spark.read.parquet(f"{tables}/wine_csv.parquet"), "California"))
    assert "StringContains(line,California)" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(corpus.count_marker_lines(spark, tables))
    assert "ReadSchema: struct<file_id:bigint,content:string>" in plan


def test_each_line_is_parsed_once(spark, tables):
    plan = etl.valid_wine_rows(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("split(line") == 1


def test_help_score_broadcasts_only_the_bounded_side(spark, tables):
    plan = _plan(corpus.packages_needing_help_from(spark, spark.read.parquet(f"{tables}/java_files.parquet")))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_stream_ingest_has_no_python(spark, tables):
    parsed = messages.parse_messages(spark.read.parquet(f"{tables}/sale_messages.parquet"))
    plan = _plan(messages.accepted_records(parsed))
    assert not any(node in plan for node in PYTHON_NODES)
