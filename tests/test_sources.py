"""Text-file sources: numbered lines per file, per-file header skipping, and the CLI's daily job."""

from __future__ import annotations

import json
import os

from shardwise import cli
from shardwise.sources.sharded import data_lines


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_daily_entry_point_runs_both_branches_under_one_stamp(spark, tables, scratch_dir, capsys):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    cli.main(["combined-etl", "--tables", tables, "--output", f"{scratch_dir}/out",
              "--run-stamp", "20240105_0200", "--jdbc-url", url])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["run_stamp"] == "20240105_0200"
    counts = {c["dataset"]: c for c in report["counts"]}
    for dataset in ("wine", "sales"):
        assert counts[dataset]["valid_rows"] + counts[dataset]["rejected_rows"] == counts[dataset]["data_lines"]
    outputs = sorted(n for n in os.listdir(f"{scratch_dir}/out/20240105_0200") if not n.startswith(("_", ".")))
    assert outputs == ["error_sales", "error_winery", "raw_sales", "raw_winery"]
    spark.conf.unset("shardwise.jdbc.url")


def test_single_job_entry_point_stores_parquet(spark, tables, scratch_dir):
    cli.main(["job", "count_by_key", "--tables", tables, "--output", f"{scratch_dir}/job"])
    stored = spark.read.parquet(f"{scratch_dir}/job")
    assert stored.count() > 0
