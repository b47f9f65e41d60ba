"""The archive CSV in one file that several tasks read."""

from __future__ import annotations

import csv
import random

import pytest

from postlens.sources.csv_files import read_archive_csv


@pytest.mark.parametrize("part_bytes", ["900", "128MB"])
def test_line_breaks_in_quotes_across_parts(spark, tmp_path, part_bytes):
    # rows made up for the test: line breaks, quotes, blank lines and backslashes inside texts
    draw = random.Random(8)
    pieces = ["a", "é", '"', '""', ",", "\n", "\n\n", "\\", " ", "word", "\\\"", "x" * 200]
    rows = [(k % 5, k, "Sun Mar 01", "NO_QUERY", f"u{k}", "".join(draw.choices(pieces, k=draw.randint(0, 12))))
            for k in range(400)] + [(4, 1000, "d", "q", "u", "long " + "line\n" * 900 + "end")]
    rows += rows[:5]
    for name, part in (("one.csv", rows[:300]), ("two.csv", rows[300:])):
        with open(tmp_path / name, "w", encoding="latin-1", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(part)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        if part_bytes == "900":
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = sorted(map(tuple, read_archive_csv(spark, str(tmp_path)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(((*row[:5], row[5] or None) for row in rows), key=repr)
