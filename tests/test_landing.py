"""Reading landed CSV files, and watching the raw stream."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from inboxlens.plans.jobs import csv_scan, has_broken_rows
from inboxlens.sources.tables import Feeds
from inboxlens.streaming import runs

# Made-up rows.
PLAIN = 'id,body\n1,"he said ""yes"", twice"\n2,\n3,""\n'
BROKEN = PLAIN + '4,"first line\nsecond ""line"""\n'


def test_only_rows_over_several_lines_keep_a_file_whole(spark, tmp_path):
    for name, text, broken in (("plain", PLAIN, False), ("broken", BROKEN, True)):
        path = tmp_path / f"{name}.csv"
        path.write_text(text)
        assert has_broken_rows(spark, str(path)) is broken
        rows = {r.id: r.body for r in csv_scan(spark, str(path)).collect()}
        assert rows["1"] == 'he said "yes", twice' and rows["2"] is None and rows["3"] == ""
        assert rows.get("4") == ('first line\nsecond "line"' if broken else None)
        assert len(rows) == (4 if broken else 3)
    (tmp_path / "large.csv").write_text("id,body\n" + "".join(f'{i},"text {i}"\n' for i in range(200_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    try:
        large = csv_scan(spark, str(tmp_path / "large.csv"))
        assert large.rdd.getNumPartitions() > 1 and large.distinct().count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


TAP = """
import sys
from pyspark.sql import SparkSession
from inboxlens.streaming import runs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
runs.stream_sends_raw(spark, sys.argv[1])
"""


def test_tap_prints_every_message(spark, tiny_dir, tmp_path):
    # Executors print to their own consoles, which a local session shares with its process.
    run = subprocess.run([sys.executable, "-c", TAP, tiny_dir, str(tmp_path)], capture_output=True, text=True, check=True,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    lines = [json.loads(line) for line in (run.stdout + run.stderr).splitlines() if line.startswith("{")]
    place = lambda r: (r["partition_no"], r["msg_offset"])
    kept = runs.stream_sends_raw(spark, tiny_dir, tap_format=None)
    assert sorted(map(place, lines)) == sorted(map(place, kept.collect())) and len(lines) == Feeds(spark, tiny_dir).messages.count()
    # No row passes through the driver.
    assert not [line for line in run.stdout.splitlines() if line.startswith("{")]
