"""Records come back whole and in order, however the file is cut into parts."""

import csv
import os
import random

import pyarrow as pa
import pytest

from paystar.sources import csv_records as module
from paystar.sources.csv_records import csv_records, line_numbers


def write(path, rows, header=("a", "b\nc", "d"), end="\n"):
    """Null as an empty field, all other values quoted."""
    with open(path, "w", encoding="utf-8", newline="") as f:
        for row in [header, *rows]:
            f.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end)


def read(spark, path):
    return [(r.position, tuple(r.fields)) for r in csv_records(spark, path, 3).orderBy("position").collect()]


@pytest.mark.parametrize("part", [64, 1000, 1 << 20])
def test_values_survive_any_cut(spark, tmp_dir, part):
    draw = random.Random(part)
    value = lambda: draw.choice([None, "", " x ", 'say "hi"', '"', '""', ",", "\n", "a\r\nb\n\n", "é 日本", '",\n"', "x" * 90 + "\n" * 30, "\r"])
    rows = [(value(), value(), value()) for _ in range(400)]
    path = os.path.join(tmp_dir, "rows.csv")
    write(path, rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        assert read(spark, path) == list(enumerate(rows, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_plain_fields_windows_lines_and_several_files(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "parts")
    os.mkdir(folder)
    write(os.path.join(folder, "part-0.csv"), [("1", None, "2")] * 3, end="\r\n")
    write(os.path.join(folder, "part-1.csv"), [])
    with open(os.path.join(folder, "part-2.csv"), "w", newline="") as f:
        csv.writer(f).writerows([["h1", "h2", "h3"], ["x", " y ", "z"], ["", "", ""]])
    assert read(spark, folder) == [(1, ("1", None, "2")), (2, ("1", None, "2")), (3, ("1", None, "2")), (4, ("x", " y ", "z")), (5, (None, None, None))]


@pytest.mark.parametrize("text", ['a,b,c\n1,2\n', 'a,b,c\n1,2,3,4\n', 'a,b,c\n1,"2,3\n', 'a,b,c\n1,2"x",3\n', 'a,b,c\n\n'])
def test_damaged_files_fail(spark, tmp_dir, text):
    path = os.path.join(tmp_dir, "bad.csv")  # made-up damage: missing, spare and unclosed values
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(Exception, match="fields|unclosed"):
        csv_records(spark, path, 3).collect()


def test_lines_are_numbered_where_they_are_read(spark, tmp_dir, monkeypatch, capsys):
    path, real = os.path.join(tmp_dir, "rows.csv"), module.stored
    write(path, [("1", "a\nb", None)] * 3)
    monkeypatch.setattr(module, "stored", lambda df, *a, **kw: df.explain() or real(df, *a, **kw))
    assert read(spark, path) == [(i, ("1", "a\nb", None)) for i in (1, 2, 3)]
    plan = capsys.readouterr().out
    assert "Scan text" in plan and "Exchange" not in plan


def test_numbers_start_anew_in_each_part_and_go_on_between_batches():
    def batch(*rows):
        return pa.RecordBatch.from_pylist([dict(zip(("file", "block", "quotes"), r)) for r in rows])
    batches = [batch(("a", 0, 1), ("a", 0, 0)), batch(("a", 0, 1), ("a", 0, 2), ("a", 9, 0), ("b", 9, 1)), batch(("b", 9, 0))]
    got = [(r["begun"], r["within"], r["outside"]) for b in line_numbers()(batches) for r in b.to_pylist()]
    assert got == [(1, 0, True), (1, 1, False), (1, 2, False), (2, 2, True), (1, 0, True), (1, 0, True), (1, 1, False)]
