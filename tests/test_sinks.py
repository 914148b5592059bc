"""File and table outputs: round trips, refusals and all-or-nothing replacement."""

from __future__ import annotations

import os
import time

import pytest

from shardwise.operators import ingest
from shardwise.plans.etl import WINE_SCHEMA
from shardwise.sinks import files


def test_text_round_trip_and_refusal(spark, scratch_dir):
    lines = ["  padded\t", "", "Château", 'quote " and, comma', "cr\rinside"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    files.write_text(df, f"{scratch_dir}/t")
    assert sorted(r.line for r in files.read_text(spark, f"{scratch_dir}/t").collect()) == sorted(lines)
    with pytest.raises(Exception):
        files.write_text(df, f"{scratch_dir}/t")


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    rows = [
        (1, "Hill, Vale", 'Say "hi"', "  padded  ", "", 90, 0.0),
        (2, "Château", "Grüner", "x", "y", 88, 12345678.5),
    ]
    df = spark.createDataFrame(rows, WINE_SCHEMA)
    files.write_csv(df.repartition(2), f"{scratch_dir}/c")
    back = files.read_csv(spark, f"{scratch_dir}/c", WINE_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    parts = [p for p in os.listdir(f"{scratch_dir}/c") if p.startswith("part-")]
    text = ""
    for part in parts:
        with open(f"{scratch_dir}/c/{part}", encoding="utf-8") as handle:
            assert handle.readline().strip() == ",".join(ingest.WINE_COLUMNS)
            text += handle.read()
    assert '1,"Hill, Vale","Say ""hi""","  padded  ","",90,0.0' in text.splitlines()
    assert "2,Château,Grüner,x,y,88,1.23456785E7" in text.splitlines()


def test_single_file(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2.0), ("a", 1.0)], "package string, score double").repartition(3)
    path = f"{scratch_dir}/one.csv"
    files.write_single_csv(df, path, ["package"])
    assert os.path.isfile(path)
    with open(path, encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["package,score", "a,1.0", "b,2.0"]
    assert [p for p in os.listdir(scratch_dir) if p != "one.csv" and not p.startswith(".")] == []


def test_run_folder_is_never_reused(spark, scratch_dir):
    files.claim_run_folder(spark, scratch_dir, "20240105_0200")
    with pytest.raises(files.RunFolderExistsError):
        files.claim_run_folder(spark, scratch_dir, "20240105_0200")


def _wines(spark, ids):
    rows = [(i, f"w{i}", "v", "p", "", 90, 10.5) for i in ids]
    typed = spark.createDataFrame(rows, "id bigint, winery string, variety string, province string, country string, points bigint, price double")
    return ingest.conform_wines(typed)


def test_written_copies_leave_no_shuffle_files(spark):
    from shardwise.sinks.files import materialize

    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return str(disk.getAllFiles().mkString(" ")).count("shuffle_")

    before = shuffle_files()
    copy = materialize(spark.range(1000).repartition(4, "id"), "copy")
    deadline = time.monotonic() + 10
    while shuffle_files() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffle_files() <= before and copy.count() == 1000


def test_working_copies_go_when_their_step_is_written(spark):
    def place(copy):
        return copy.inputFiles()[0].removeprefix("file://")

    before = files.materialize(spark.range(3), "before")
    with files.working_copies(spark):
        with files.working_copies(spark):
            inner = place(files.materialize(spark.range(3), "inner"))
            step = place(files.materialize(spark.range(3), "step", outlives=True))
        assert not os.path.exists(inner) and os.path.exists(step)
        result = files.materialize(spark.range(4), "result", outlives=True)
    assert not os.path.exists(step)
    assert (before.count(), result.count()) == (3, 4)
