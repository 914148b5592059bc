"""Validated ETL of the wine catalogue and the weekly sales export.

Each job reads sharded CSV lines, validates them in one projection, writes the
valid rows as quoted CSV shards and the rejected lines verbatim under one
run-stamped folder, and replaces a relational table all-or-nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import ingest
from shardwise.operators.relational import top_k
from shardwise.session import JDBC_URL_CONF, fresh_path
from shardwise.sinks import files, tables
from shardwise.sources.sharded import data_lines
from shardwise.sources.tables import read_table
from shardwise.sources.text import number_text_lines

LOG = logging.getLogger(__name__)

WINE_SCHEMA = "id bigint, winery string, variety string, province string, country string, points bigint, price double"
SALES_SCHEMA = "time_stamp timestamp_ntz, product_name string, units_sold bigint, retail_price double"


def run_stamp(now: datetime | None = None) -> str:
    """The run stamp ``yyyyMMdd_HHmm`` (UTC) that names a run's output folder."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M")


def default_jdbc_url(spark: SparkSession, database: str = "catalog") -> str:
    """The configured JDBC URL, or an embedded Derby database under the output root.

    Embedded Derby lives inside this Spark JVM: it serves local runs only.
    Clusters set ``shardwise.jdbc.url`` to a shared database.
    """
    configured = spark.conf.get(JDBC_URL_CONF, None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {JDBC_URL_CONF} to a database that the cluster can reach")
    folder = fresh_path(spark, database)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return f"jdbc:derby:{folder};create=true"


@dataclass
class EtlResult:
    """What one ETL run produced: its folder, row counts and the tagged lines."""

    run_folder: str
    valid_rows: int
    rejected_rows: int
    tagged: DataFrame


def tagged_wine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wine data lines (line 1 of each file skipped) with typed fields, ``valid`` and ``reason``."""
    return ingest.tag_wine_lines(data_lines(read_table(spark, tables_dir, "wine_csv")))


def tagged_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales data lines (line 1 of each file skipped) with typed fields, ``valid`` and ``reason``."""
    return ingest.tag_sales_lines(data_lines(read_table(spark, tables_dir, "sales_csv")))


def stage_verdicts(tagged: DataFrame, name: str) -> DataFrame:
    """Validate once: write the tagged lines as Parquet on shared storage and read them back.

    The clean file, the rejects and the table load all read this copy, with
    the ``valid`` filter pushed into its scan, instead of parsing every line
    again per output; a lost executor re-reads the copy, not the raw input.
    A valid line keeps only its typed fields and a rejected one only its raw
    text, so the copy is no larger than the input.
    """
    spark = tagged.sparkSession
    path = fresh_path(spark, f"{name}-verdicts")
    keys = {"file_name", "line_no", "valid", "reason"}
    slim = tagged.select(
        *[
            F.col(c) if c in keys
            else F.when(~F.col("valid"), F.col(c)).alias(c) if c == "line"
            else F.when(F.col("valid"), F.col(c)).alias(c)
            for c in tagged.columns
        ]
    )
    slim.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_outputs(tagged: DataFrame, folder: str, clean_name: str, error_name: str, columns) -> tuple[int, int]:
    valid_seen, rejected_seen = Observation(f"{clean_name}_rows"), Observation(f"{error_name}_rows")
    clean = tagged.where("valid").select(*columns).observe(valid_seen, F.count(F.lit(1)).alias("n"))
    files.write_csv(clean, f"{folder}/{clean_name}")
    rejects = tagged.where(~F.col("valid")).select("line").observe(rejected_seen, F.count(F.lit(1)).alias("n"))
    files.write_text(rejects, f"{folder}/{error_name}")
    n_valid, n_rejected = int(valid_seen.get["n"]), int(rejected_seen.get["n"])
    LOG.info("%s: %d valid rows, %d rejected lines", folder, n_valid, n_rejected)
    return n_valid, n_rejected


def _run_folder(spark: SparkSession, output_root: str, stamp: str, claim: bool) -> str:
    if claim:
        return files.claim_run_folder(spark, output_root, stamp)
    folder = f"{output_root.rstrip('/')}/{stamp}"
    if not files.path_exists(spark, folder):
        raise FileNotFoundError(f"run folder was not claimed: {folder}")
    return folder


def load_wine_lines(
    lines: DataFrame,
    output_root: str,
    stamp: str,
    jdbc_url: str | None,
    before_swap=None,
    claim: bool = True,
    properties: dict[str, str] | None = None,
) -> EtlResult:
    """Validate wine lines, write ``raw_winery`` and ``error_winery`` under ``output_root/stamp``,
    and replace the keyed catalogue table (when ``jdbc_url`` is given).

    With ``claim`` the run folder must not exist yet; otherwise the caller has
    claimed it for several jobs of one run. ``properties`` go to the database
    connection: ``user``, ``password``, ``driver`` and whatever else it takes.
    """
    folder = _run_folder(lines.sparkSession, output_root, stamp, claim)
    tagged = stage_verdicts(ingest.tag_wine_lines(data_lines(lines)), "wine")
    n_valid, n_rejected = _write_outputs(tagged, folder, "raw_winery", "error_winery", ingest.WINE_COLUMNS)
    if jdbc_url:
        conformed = ingest.conform_wines(ingest.valid_wines(tagged))
        tables.replace_table(conformed, jdbc_url, ingest.WINE_TABLE, properties, before_swap=before_swap, expected_rows=n_valid)
    return EtlResult(folder, n_valid, n_rejected, tagged)


def run_wine_etl(
    spark: SparkSession,
    tables_dir: str,
    output_root: str,
    stamp: str,
    jdbc_url: str | None,
    before_swap=None,
    claim: bool = True,
) -> EtlResult:
    """:func:`load_wine_lines` over the wine line table."""
    return load_wine_lines(read_table(spark, tables_dir, "wine_csv"), output_root, stamp, jdbc_url, before_swap, claim)


def load_sales_lines(
    lines: DataFrame,
    output_root: str,
    stamp: str,
    jdbc_url: str | None,
    claim: bool = True,
    properties: dict[str, str] | None = None,
) -> EtlResult:
    """Validate sales lines, write ``raw_sales`` and ``error_sales`` under ``output_root/stamp``,
    and replace the sales table (date, text, integer and decimal columns, no key)."""
    folder = _run_folder(lines.sparkSession, output_root, stamp, claim)
    tagged = stage_verdicts(ingest.tag_sales_lines(data_lines(lines)), "sales")
    n_valid, n_rejected = _write_outputs(tagged, folder, "raw_sales", "error_sales", ingest.SALES_COLUMNS)
    if jdbc_url:
        conformed = ingest.conform_sales(ingest.valid_sales(tagged))
        tables.replace_table(conformed, jdbc_url, ingest.SALES_TABLE, properties, expected_rows=n_valid)
    return EtlResult(folder, n_valid, n_rejected, tagged)


def run_sales_etl(
    spark: SparkSession, tables_dir: str, output_root: str, stamp: str, jdbc_url: str | None, claim: bool = True
) -> EtlResult:
    """:func:`load_sales_lines` over the sales line table."""
    return load_sales_lines(read_table(spark, tables_dir, "sales_csv"), output_root, stamp, jdbc_url, claim)


def load_csv_files(
    spark: SparkSession,
    output_root: str,
    stamp: str,
    jdbc_url: str,
    properties: dict[str, str] | None = None,
    wine_folder: str | None = None,
    sales_folder: str | None = None,
) -> list[EtlResult]:
    """The scheduled production load: CSV shards from folders into the database.

    ``split_*.csv`` in ``wine_folder`` replaces the catalogue table and
    ``sales_export_*.csv`` in ``sales_folder`` the sales table; either may be left
    out. Files of any size are read in splits. Valid rows and rejected lines go
    under one folder named by the run stamp.
    """
    files.claim_run_folder(spark, output_root, stamp)
    results = []
    for folder, shards, load in ((wine_folder, "split_*.csv", load_wine_lines), (sales_folder, "sales_export_*.csv", load_sales_lines)):
        if folder:
            lines = number_text_lines(spark, f"{folder.rstrip('/')}/{shards}")
            results.append(load(lines, output_root, stamp, jdbc_url, claim=False, properties=properties))
    return results


def wine_catalog_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the wine ETL into a fresh output root; return the valid rows."""
    root = fresh_path(spark, "wine-etl")
    result = run_wine_etl(spark, tables_dir, root, run_stamp(), default_jdbc_url(spark))
    return ingest.valid_wines(result.tagged)


def sales_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales ETL into a fresh output root; return the valid rows."""
    root = fresh_path(spark, "sales-etl")
    result = run_sales_etl(spark, tables_dir, root, run_stamp(), default_jdbc_url(spark))
    return ingest.valid_sales(result.tagged)


def line_counts(tagged: DataFrame, dataset: str, by_file: bool) -> DataFrame:
    """Data lines, valid rows and rejected lines, per data set or per file."""
    keys = ["file_name"] if by_file else []
    return tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_rows"),
    ).select(F.lit(dataset).alias("dataset"), *keys, "data_lines", "valid_rows", "rejected_rows")


def run_combined_etl(
    spark: SparkSession, tables_dir: str, output_root: str, stamp: str, jdbc_url: str | None
) -> DataFrame:
    """Both ETL jobs as independent branches writing into one run-stamped folder; the per-data-set counts.

    One job's failure does not stop the other; the errors are raised together at the end.
    """
    files.claim_run_folder(spark, output_root, stamp)
    results, errors = [], []
    for branch in (run_wine_etl, run_sales_etl):
        try:
            results.append(branch(spark, tables_dir, output_root, stamp, jdbc_url, claim=False))
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup(f"{len(errors)} of 2 ETL jobs failed", errors)
    wine, sales = results
    return line_counts(wine.tagged, "wine", False).unionByName(line_counts(sales.tagged, "sales", False))


def combined_etl(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """The daily entry point: one run stamp (default: now, UTC) for both jobs."""
    return run_combined_etl(
        spark, tables_dir, fresh_path(spark, "combined-etl"), stamp or run_stamp(), default_jdbc_url(spark)
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: data lines, accepted rows and rejected lines, for both ETL inputs.

    Every line of a file is read once, line 1 included but counted nowhere, so a
    file whose data lines are all rejected, or that has none, still has a row.
    """

    def per_file(name: str, dataset: str, tag) -> DataFrame:
        tagged = tag(read_table(spark, tables_dir, name)).select("file_name", "line_no", "valid")
        data = F.col("line_no") > 1
        return tagged.groupBy("file_name").agg(
            F.count(F.when(data, 1)).alias("data_lines"),
            F.count(F.when(data & F.col("valid"), 1)).alias("valid_rows"),
            F.count(F.when(data & ~F.col("valid"), 1)).alias("rejected_rows"),
        ).select(F.lit(dataset).alias("dataset"), "file_name", "data_lines", "valid_rows", "rejected_rows")

    return per_file("wine_csv", "wine", ingest.tag_wine_lines).unionByName(
        per_file("sales_csv", "sales", ingest.tag_sales_lines)
    )


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected data lines per data set, input file and first failing reason."""

    def per_reason(tagged: DataFrame, dataset: str) -> DataFrame:
        return (
            tagged.where(~F.col("valid"))
            .groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("rejected_lines"))
            .select(F.lit(dataset).alias("dataset"), "file_name", "reason", "rejected_lines")
        )

    return per_reason(tagged_wine_lines(spark, tables_dir), "wine").unionByName(
        per_reason(tagged_sales_lines(spark, tables_dir), "sales")
    )


class _Stop(RuntimeError):
    pass


def wine_etl_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first wine ETL run stopped after staging, then a clean second run; the table read back."""
    root = fresh_path(spark, "wine-rerun")
    url = default_jdbc_url(spark)

    def stop() -> None:
        raise _Stop("run stopped before the table swap")

    try:
        run_wine_etl(spark, tables_dir, root, "20240105_0200", url, before_swap=stop)
    except tables.TableLoadError:
        pass
    run_wine_etl(spark, tables_dir, root, "20240105_0201", url)
    return tables.read_jdbc_table(spark, url, ingest.WINE_TABLE)


def scan_sharded_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wine shard lines except line 1 of each file, verbatim."""
    return data_lines(read_table(spark, tables_dir, "wine_csv"))


def typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales data lines with their CSV field count and first four fields typed, null where they do not convert."""
    return ingest.typed_sales_fields(data_lines(read_table(spark, tables_dir, "sales_csv")))


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wine data line with its verdict.

    The verdicts are written once, and the run's valid and rejected line counts,
    taken on the way, are logged.
    """
    counts = Observation("quarantine_counts")
    verdicts = ingest.quarantine(tagged_wine_lines(spark, tables_dir)).observe(
        counts,
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_lines"),
    )
    written = files.materialize(verdicts, "wine-verdicts")
    LOG.info("wine lines: %(valid_lines)d valid, %(rejected_lines)d rejected", counts.get)
    return written


def default_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wine price rule per line with at least seven fields: raw text, value (empty is 0) and whether it defaulted."""
    return ingest.wine_price_defaults(data_lines(read_table(spark, tables_dir, "wine_csv")))


def conform_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales rows narrowed to the sales table's types: date, text (empty as null), int, decimal(20,6)."""
    return ingest.conform_sales(ingest.valid_sales(tagged_sales_lines(spark, tables_dir)))


def valid_wine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid wine rows: ``file_name, line_no`` and the seven catalogue columns."""
    return ingest.valid_wines(tagged_wine_lines(spark, tables_dir))


def valid_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid sales rows: ``file_name, line_no`` and the four export columns."""
    return ingest.valid_sales(tagged_sales_lines(spark, tables_dir))


def wine_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, verbatim: wines, distinct wineries and mean points."""
    return valid_wine_rows(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("wines"),
        F.count_distinct("winery").alias("wineries"),
        F.avg(F.col("points").cast("double")).alias("avg_points"),
    )


def most_expensive_wines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` priciest valid wines (NaN above every number), ties by id, file and line."""
    wines = valid_wine_rows(spark, tables_dir)
    ranked = top_k(wines, "price", k, tie_keys=["id", "file_name", "line_no"])
    return ranked.select("rank", "id", "winery", "country", "points", "price")


def units_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold (negatives included) and valid rows per exact product name."""
    return valid_sales_rows(spark, tables_dir).groupBy("product_name").agg(
        F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("rows")
    )


def weekly_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and rows per product and Monday-started calendar week of each row's own time stamp."""
    sales = valid_sales_rows(spark, tables_dir)
    week = F.date_trunc("week", F.col("time_stamp")).cast("date")
    return sales.groupBy(week.alias("week_start"), "product_name").agg(
        F.sum("units_sold").alias("units"),
        F.sum(F.col("units_sold").cast("double") * F.col("retail_price")).alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def write_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid wine rows written as quoted CSV shards with a header, read back with the same schema."""
    path = fresh_path(spark, "wine-csv")
    files.write_csv(valid_wine_rows(spark, tables_dir).select(*ingest.WINE_COLUMNS), path)
    return files.read_csv(spark, path, WINE_SCHEMA)


def write_rejects_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected wine lines written verbatim to their own folder, read back."""
    path = fresh_path(spark, "wine-rejects")
    files.write_text(ingest.rejected_lines(tagged_wine_lines(spark, tables_dir)), path)
    return files.read_text(spark, path)


def write_run_output(spark: SparkSession, tables_dir: str, stamp: str = "20240105_0200") -> DataFrame:
    """The wine ETL's file outputs under ``root/stamp``: one row per output with its path and row count."""
    root = fresh_path(spark, "run-output")
    result = run_wine_etl(spark, tables_dir, root, stamp, None)
    rows = [("raw_winery", f"{result.run_folder}/raw_winery", result.valid_rows),
            ("error_winery", f"{result.run_folder}/error_winery", result.rejected_rows)]
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def replace_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid wine rows loaded all-or-nothing into the keyed catalogue table; the table read back."""
    url = default_jdbc_url(spark)
    conformed = files.materialize(ingest.conform_wines(valid_wine_rows(spark, tables_dir)), "catalogue-rows")
    tables.replace_table(conformed, url, ingest.WINE_TABLE)
    return tables.read_jdbc_table(spark, url, ingest.WINE_TABLE)
