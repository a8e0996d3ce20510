"""Archives read back to the pages they were made of, whatever the payloads hold."""

import hashlib

from paystar.llm.archives import read_archives, write_archives

# Made up: a payload that looks like a whole record, and one that breaks off inside a header.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 30\r\n\r\nHTTP/1.1 200 OK\r\n\r\n0123456789\r\n\r\n\r\n"


def expected(rows):
    first, out = {}, []
    for i, _, html, _ in rows:
        if len((html or "").encode()) >= 100 and i is not None:
            first[html] = min(first.get(html, i), i)
    for i, _, html, _ in rows:
        body = (html or "").encode()
        ref = first.get(html) if len(body) >= 100 else None
        revisit = ref is not None and ref != i
        out.append((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", ref if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, rng, tmp_dir):
    texts = [None, "", "short", "short", "é" * 50, "é" * 50, RECORD, RECORD * 3, "x" + RECORD + "y", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n",
             "WARC/1.1\r\n" * 40, "\r\n\r\n" * 30, "long é " * 60_000, "WARC/1.1\r\nContent-Length: 999999\r\n\r\nx", "WARC/1.1"]
    rows = [(i, rng.choice([None, "http://a.example/\r\nx", "http://b.example/"]), rng.choice(texts), "x") for i in range(300)]
    rows += [(1000, "u", "tail WARC/1.1\r\n", None), (None, "u", "none", None), (5, "u", "again", None), (5, "u", "again", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for n, split in enumerate(("100000", "7001", "128m")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            write_archives(pages.repartition(3), f"{tmp_dir}/{n}")
            got = read_archives(spark, f"{tmp_dir}/{n}").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
            assert sorted(map(tuple, got), key=str) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    write_archives(pages.limit(0), f"{tmp_dir}/none")
    assert read_archives(spark, f"{tmp_dir}/none").count() == 0


def test_splits_may_change_between_reads(spark, tmp_dir):
    rows = [(i, "u", f"{i} " + RECORD * (i % 4) + "z" * 500, None) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        write_archives(pages.repartition(2), f"{tmp_dir}/a")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        records = read_archives(spark, f"{tmp_dir}/a").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
        assert sorted(map(tuple, records.collect()), key=str) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
