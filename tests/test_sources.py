"""Strict extract reading: CSV quoting rules, ragged rows, layout checks, landing."""

import os

import pytest

from paystar.sources.extracts import read_csv, read_extract
from paystar.sources.schemas import raw_schema
from paystar.sources.store import TableStore


def test_csv_keeps_quoted_empty_apart_from_null(spark, tmp_dir):
    path = os.path.join(tmp_dir, "mcc.csv")
    # Made-up category rows: a doubled quote inside a quoted code, an unquoted
    # empty field and a quoted empty field.
    with open(path, "w", encoding="utf-8") as f:
        f.write('code,description,notes,updated_by\n')
        f.write('"""5411""",grocery stores,,team\n')
        f.write('5812,"dining, casual","",\n')
    rows = read_csv(spark, path, raw_schema("mcc", with_order=False)).collect()
    assert rows[0].code == '"5411"' and rows[0].notes is None
    assert rows[1].description == "dining, casual" and rows[1].notes == "" and rows[1].updated_by is None


def test_csv_ragged_row_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "mcc.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,description,notes,updated_by\n5411,grocery\n")
    with pytest.raises(Exception):
        read_csv(spark, path, raw_schema("mcc", with_order=False)).write.format("noop") \
            .mode("overwrite").save()


def test_parquet_with_other_layout_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "mcc_extract.parquet")
    spark.createDataFrame([(5411, "grocery")], "code int, description string") \
        .write.parquet(path)
    with pytest.raises(Exception):
        read_extract(spark, tmp_dir, "mcc").collect()


def test_missing_and_extra_columns_fail(spark, tmp_dir):
    spark.createDataFrame([], raw_schema("mcc")).drop("notes").selectExpr("*", "'' as other") \
        .write.parquet(os.path.join(tmp_dir, "mcc_extract.parquet"))
    with pytest.raises(ValueError, match="missing.*notes.*unexpected.*other"):
        read_extract(spark, tmp_dir, "mcc")


def test_csv_binds_by_position_and_keeps_file_order(spark, tmp_dir):
    # Made-up category file whose header names differ from the schema's.
    with open(os.path.join(tmp_dir, "mcc_extract.csv"), "w", encoding="utf-8") as f:
        f.write("mcc,text,remark,team\n5812,dining,,a\n5411,grocery,,b\n5411,Grocery,,c\n")
    rows = read_extract(spark, tmp_dir, "mcc", "csv").orderBy("src_row").collect()
    assert [(r.code, r.updated_by) for r in rows] == [("5812", "a"), ("5411", "b"), ("5411", "c")]
    assert len({r.src_row for r in rows}) == 3


def test_landing_replaces_and_counts(spark, tmp_dir):
    from builders import card, mcc, txn, user, write_extracts
    from paystar import queries

    source = write_extracts(spark, os.path.join(tmp_dir, "src"), [txn("1"), txn("1")],
                            [user("1")], [card("10", "1", "4000000000000010")], [mcc("5411")])
    target = os.path.join(tmp_dir, "raw")
    for _ in range(2):
        got = {r.entity: r.rows for r in queries.ingest_raw_extracts(spark, source, target).collect()}
    assert got == {"transactions": 2, "users": 1, "cards": 1, "mcc": 1}
    assert TableStore(spark, target).read("transactions").count() == 2
