"""Laws: rows are conserved, results do not depend on partitioning, and values survive round trips."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardwise.operators import corpus, ingest, retail
from shardwise.operators.relational import keep_rows
from shardwise.plans import etl
from shardwise.sinks import files
from shardwise.sources.sharded import data_lines
from tests.comparison import differences


def test_valid_plus_rejected_is_every_data_line(spark, tables):
    for tagged in (etl.tagged_wine_lines(spark, tables), etl.tagged_sales_lines(spark, tables)):
        total = tagged.count()
        assert keep_rows(tagged, F.col("valid")).count() + ingest.rejected_lines(tagged).count() == total


def test_results_do_not_depend_on_partitioning(spark, tables):
    files_table = spark.read.parquet(f"{tables}/java_files.parquet")
    till = spark.read.parquet(f"{tables}/sales_tsv.parquet")
    for parts in (1, 5, 13):
        uses = corpus.package_use_counts(corpus.expand_hierarchy(corpus.import_names(
            corpus.source_lines(files_table.repartition(parts)))))
        base = corpus.package_use_counts(corpus.expand_hierarchy(corpus.import_names(corpus.source_lines(files_table))))
        a, b = differences([tuple(r) for r in uses.collect()], [tuple(r) for r in base.collect()])
        assert not a and not b
        tiers = Counter(tuple(r) for r in retail.tag_tiers(retail.till_sales(till.repartition(parts))).collect())
        assert tiers == Counter(tuple(r) for r in retail.tag_tiers(retail.till_sales(till)).collect())


def test_duplicate_offers_change_nothing(spark, tables):
    offers = spark.read.parquet(f"{tables}/offers_tsv.parquet")
    top = retail.top_sellers(retail.till_sales(spark.read.parquet(f"{tables}/sales_tsv.parquet")))
    once = Counter(tuple(r) for r in retail.on_offer(top, offers).collect())
    thrice = Counter(tuple(r) for r in retail.on_offer(top, offers.unionAll(offers).unionAll(offers)).collect())
    assert once == thrice


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r\x00"), max_size=15)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**40), 2**40), text, text, st.floats(allow_nan=False, width=64)),
                min_size=1, max_size=15))
def test_csv_round_trip(spark, rows):
    import tempfile

    df = spark.createDataFrame(rows, "id bigint, winery string, country string, price double")
    path = f"{tempfile.mkdtemp(prefix='csv-law-')}/out"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id bigint, winery string, country string, price double")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_data_lines_keep_blank_and_repeated_header_lines(spark, tables):
    lines = spark.read.parquet(f"{tables}/wine_csv.parquet")
    kept = data_lines(lines)
    assert kept.count() == lines.where("line_no > 1").count()
    assert kept.where(F.trim("line") == "").count() == lines.where("line_no > 1 and trim(line) = ''").count()


def test_results_do_not_depend_on_the_session_time_zone(spark, tables):
    from datetime import datetime, timezone

    from shardwise.plans import events

    fallback = datetime(2030, 1, 1, tzinfo=timezone.utc)

    def results():
        return (
            sorted(map(tuple, etl.valid_sales_rows(spark, tables).collect())),
            sorted(map(tuple, events.sliding_window_count(spark, tables).collect())),
            sorted(map(tuple, events.assign_event_time(spark, tables, fallback).collect())),
            sorted(map(tuple, etl.weekly_product_revenue(spark, tables).collect())),
        )

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = results()
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        in_lima = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == in_lima
