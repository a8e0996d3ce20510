"""WARC archives of web pages, written and read as Spark text files.

A reader that looks for the version line that opens each record also finds it inside
payloads, for example in an archived archive. So tasks only propose records, each with the
offset where its successor must begin. Following these links from the start of a file by
pointer jumping keeps the true records; whatever the chain jumps over is payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.stored import stored
from paystar.session import scratch_dir

MAGIC, BREAK = "WARC/1.1\r\n", "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED = 100


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of LEAST_SHARED bytes or more, the one with the smallest id
    is a response and the others are revisits of it, without the payload. Null payloads are
    empty; null ids and addresses are written as empty values. Rows repeated with that smallest
    id are each a response. Other columns are ignored.
    """
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.regexp_replace(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("body"))
    rows = rows.select("id", "url", "body", F.octet_length("body").alias("bytes"), F.sha2(F.col("body").cast("binary"), 256).alias("digest"))
    shared = stored(rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
                    .where("n > 1").select("digest", "first"), "shared-payloads")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda x: F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("WARC-Target-URI: "), "url", F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(BREAK))
    rows.join(shared, "digest", "left").select(F.concat(head, block)).write.option("lineSep", BREAK).text(path)


def _record(value: Column) -> dict[str, Column]:
    """The parts of a record; ``value`` begins after the version line."""
    header = F.substring_index(value, BREAK, 1)
    field = lambda name: F.regexp_extract(F.concat(F.lit("\n"), header), rf"(?i)\n{name}: *([^\r\n]*)", 1)
    begin = F.octet_length(header) + len(BREAK)
    length = F.when(begin <= F.octet_length(value), field("Content-Length").try_cast("long"))
    http = F.substring_index(F.substring(value, F.char_length(header) + len(BREAK) + 1, F.lit(1 << 30)), BREAK, 1)
    payload = F.substring(value.cast("binary"), (begin + F.octet_length(http) + len(BREAK) + 1).cast("int"),
                          F.greatest(length - F.octet_length(http) - len(BREAK), F.lit(0)).cast("int"))
    told = F.regexp_extract(http, r"(?i)\nContent-Length: *(\d+)", 1).try_cast("long")
    kind, digest = field("WARC-Type"), F.sha2(payload, 256)
    number = lambda x: F.regexp_extract(x, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return {
        "content": begin + length, "record_type": kind, "page_id": number(field("WARC-Record-ID")), "refers_to": number(field("WARC-Refers-To")), "url": field("WARC-Target-URI"),
        "payload_bytes": F.when(kind == "revisit", told).otherwise(F.octet_length(payload)).cast("long"),
        "payload_digest": F.when(kind == "revisit", F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "")).otherwise(digest),
    }


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


FIELDS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]


def _reached(chains: DataFrame) -> DataFrame:
    """Where the chain from each file's start enters its runs of linked records.

    ``chains`` has file, run, first and last (offsets of a run's records) and exit, the offset
    that its last record names. Links double in length with every step.
    """
    entries = chains.select("file", F.col("exit").alias("at")).unionByName(chains.select("file", F.lit(0).cast("long").alias("at"))).distinct()
    links = stored(entries.join(chains, "file").where("at between first and last").select("file", "at", F.col("exit").alias("to")), "links")
    reached, n = links.where("at = 0").select("file", "at"), -1
    while True:
        reached = stored(reached.unionByName(reached.join(links, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct(), "reached")
        now = reached.count()
        if now == n:
            return reached
        n = now
        onward = links.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        links = stored(links.join(onward, ["file", "to"], "left").select("file", "at", F.coalesce("next", "to").alias("to")), "links")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files: page_id, url, record_type, refers_to and the
    full payload's payload_bytes and payload_digest (of a revisit as its record states them).

    Files are split among tasks at any byte. Content after a broken link of the chain is left
    out; an empty folder of archives gives an empty result.
    """
    texts = spark.read.option("lineSep", MAGIC).text(path)
    pieces = texts.select("value", _digest("value").alias("piece"), F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
    size = F.octet_length("value").cast("long") + len(MAGIC)
    found = stored(pieces.select("file", "split", "row", "piece", size.alias("size"), *[c.alias(k) for k, c in _record(F.col("value")).items()]), "candidates")
    # Offsets: sizes summed inside a split, after those of the file's earlier splits.
    splits = found.groupBy("file", "split").agg(F.sum("size").alias("size"))
    before = lambda *keys: Window.partitionBy("file", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    base = splits.select("file", "split", F.coalesce(F.sum("size").over(before("split")), F.lit(0)).alias("base"))
    text = F.col("base") + F.coalesce(F.sum("size").over(before("split", "row")), F.lit(0))
    in_file = Window.partitionBy("file").orderBy("at")
    # The first piece of a file lies before the first version line.
    placed = found.join(base, ["file", "split"]).withColumn("at", text - len(MAGIC)).where("at >= 0")
    placed = placed.withColumn("next", F.col("at") + len(MAGIC) + F.col("content") + len(BREAK)).withColumn("end", F.col("at") + F.col("size"))
    follows = F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False))
    placed = placed.withColumn("starts", (~follows).cast("int"))
    placed = stored(placed.withColumn("run", F.sum("starts").over(in_file.rowsBetween(Window.unboundedPreceding, 0))), "placed-candidates")

    chains = placed.groupBy("file", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("next", "at").alias("exit"))
    entered = (_reached(chains).join(chains, "file").where("at between first and last")
               .groupBy("file", "run").agg(F.min("at").alias("entry")))
    kept = placed.join(entered, ["file", "run"], "left").withColumn("linked", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)) & F.col("next").isNotNull())
    # A piece belongs to the last true record before it, up to that record's end.
    owner = F.last(F.when(F.col("linked"), F.struct("at", "next")), ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    kept = stored(kept.withColumn("owner", owner).withColumn("whole", F.col("next") <= F.col("end")), "records")
    whole = kept.where("linked and whole").select(*FIELDS)

    cut = kept.where("linked and not whole").select("file", F.col("at").alias("begin"))
    parts = stored(kept.where("at < owner.next").select("file", "piece", "at", F.col("owner.at").alias("begin"))
                   .join(cut, ["file", "begin"]), "parts")
    # Splits may differ when the files are read again, so pieces are found by their content.
    again = (texts.select("value", _digest("value").alias("piece")).join(parts.select("piece").distinct(), "piece", "left_semi")
             .groupBy("piece").agg(F.first("value").alias("value")))
    joined = (again.join(parts, "piece").groupBy("file", "begin")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    return whole.unionByName(joined.select(*[c.alias(k) for k, c in _record(F.col("value")).items() if k in FIELDS]).select(*FIELDS))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    path = scratch_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{source}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
