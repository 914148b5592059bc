"""Command-line entry points for scheduled runs (``spark-submit -m`` style).

    python -m shardwise.cli combined-etl --tables DIR --output ROOT [--run-stamp yyyyMMdd_HHmm] [--jdbc-url URL]
    python -m shardwise.cli load-files --wines DIR --sales DIR --output ROOT --jdbc-url URL [--jdbc-user NAME] [--jdbc-driver CLASS]
    python -m shardwise.cli load-sales --tables DIR --table PATH [FILE_NAME ...]
    python -m shardwise.cli ingest-messages --inbox DIR --records PATH --rejects PATH --progress PATH
    python -m shardwise.cli report (search --term T | packages --k K | offers --threshold N) --tables DIR --output PATH
    python -m shardwise.cli job NAME --tables DIR --output PATH

``combined-etl`` is the daily job: both ETL branches share one run stamp
(default: now, UTC) and write into ``ROOT/<stamp>/``. ``load-files`` does the same
from folders of CSV files; it takes the database password from the environment
variable ``SHARDWISE_JDBC_PASSWORD``. ``job`` runs any other job of the package
and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import json
import os
from dataclasses import asdict

from shardwise.plans import corpus, deliveries, etl, events, pricing, retail
from shardwise.session import JDBC_URL_CONF, build_session
from shardwise.streaming import messages, till

PASSWORD_VARIABLE = "SHARDWISE_JDBC_PASSWORD"
JOBS = {
    "wine_catalog_etl": etl.wine_catalog_etl,
    "sales_etl": etl.sales_etl,
    "reject_summary": etl.reject_summary,
    "product_revenue": retail.product_revenue,
    "top_products": retail.top_products,
    "publish_product_revenue": retail.publish_product_revenue,
    "top_and_poor_sellers": retail.top_and_poor_sellers,
    "count_by_key": retail.count_by_key,
    "offers_per_type": retail.offers_per_type,
    "weekly_product_revenue": etl.weekly_product_revenue,
    "top_sellers_on_offer": retail.top_sellers_on_offer,
    "hourly_sales": events.hourly_sales,
    "hourly_sales_by_product": events.hourly_sales_by_product,
    "search_lines_prefix": corpus.search_lines_prefix,
    "search_lines_contains": corpus.search_lines_contains,
    "popular_packages": corpus.popular_packages,
    "packages_needing_help": corpus.packages_needing_help,
    "package_rank": corpus.package_rank,
    "till_sales_priced": pricing.till_sales_priced,
    "price_history": pricing.price_history,
    "missing_wine_prices": pricing.missing_wine_prices,
    "reconcile_sales_feeds": deliveries.reconcile_sales_feeds,
    "stream_json_to_table": messages.stream_json_to_table,
    "hourly_sales_stream": till.hourly_sales_stream,
}


REPORTS = {
    "search": (corpus.search_lines_contains, "term", str, "catalogue lines that contain TERM"),
    "packages": (corpus.popular_packages, "k", int, "the K most imported packages"),
    "offers": (retail.top_sellers_on_offer, "threshold", int, "products on offer that sold THRESHOLD or more at once"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shardwise")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("combined-etl", help="run both ETL jobs under one run stamp")
    daily.add_argument("--tables", required=True)
    files_etl = sub.add_parser("load-files", help="load folders of CSV shards into the database")
    files_etl.add_argument("--wines", help="folder with split_*.csv")
    files_etl.add_argument("--sales", help="folder with sales_export_*.csv")
    files_etl.add_argument("--jdbc-user")
    files_etl.add_argument("--jdbc-driver", help="class name of the JDBC driver")
    for etl_job in (daily, files_etl):
        etl_job.add_argument("--output", required=True)
        etl_job.add_argument("--run-stamp")
        etl_job.add_argument("--jdbc-url", required=etl_job is files_etl)
    one = sub.add_parser("job", help="run one job and store its result as Parquet")
    one.add_argument("name", choices=sorted(JOBS))
    one.add_argument("--tables", required=True)
    one.add_argument("--output", required=True)
    report = sub.add_parser("report", help="write one report as text lines")
    kinds = report.add_subparsers(dest="report", required=True)
    for name, (_, parameter, kind, summary) in REPORTS.items():
        one_report = kinds.add_parser(name, help=summary)
        one_report.add_argument(f"--{parameter}", type=kind, required=True)
        one_report.add_argument("--tables", required=True)
        one_report.add_argument("--output", required=True, help="folder for the report; it must not exist")
    messages_run = sub.add_parser("ingest-messages", help="take up the message files that arrived since the last run")
    messages_run.add_argument("--inbox", required=True)
    messages_run.add_argument("--records", required=True)
    messages_run.add_argument("--rejects", required=True)
    messages_run.add_argument("--progress", required=True, help="folder that remembers what has been taken up")
    delivery = sub.add_parser("load-sales", help="add sales export files to the table kept by day")
    delivery.add_argument("--tables", required=True)
    delivery.add_argument("--table", required=True, help="folder of the daily sales table")
    delivery.add_argument("file_names", nargs="*", help="names of the files (default: all)")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"shardwise-{args.command}")
    if args.command == "combined-etl":
        if args.jdbc_url:
            spark.conf.set(JDBC_URL_CONF, args.jdbc_url)
        stamp = args.run_stamp or etl.run_stamp()
        url = args.jdbc_url or etl.default_jdbc_url(spark)
        counts = etl.run_combined_etl(spark, args.tables, args.output, stamp, url)
        print(json.dumps({"run_stamp": stamp, "counts": [r.asDict() for r in counts.collect()]}))
    elif args.command == "load-files":
        given = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_VARIABLE), "driver": args.jdbc_driver}
        properties = {name: value for name, value in given.items() if value}
        stamp = args.run_stamp or etl.run_stamp()
        results = etl.load_csv_files(spark, args.output, stamp, args.jdbc_url, properties, args.wines, args.sales)
        print(json.dumps({"run_stamp": stamp, "valid": [r.valid_rows for r in results], "rejected": [r.rejected_rows for r in results]}))
    elif args.command == "report":
        job, parameter, *_ = REPORTS[args.report]
        job(spark, args.tables, output=args.output, **{parameter: getattr(args, parameter)})
    elif args.command == "ingest-messages":
        print(json.dumps(asdict(messages.catch_up(spark, args.inbox, args.records, args.rejects, args.progress))))
    elif args.command == "load-sales":
        deliveries.load_sales_deliveries(spark, args.tables, args.table, args.file_names)
    else:
        JOBS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
