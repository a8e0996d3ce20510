"""Texts as packed token ids in files, in order, ready for loaders that read ranges of ids.

A token file is a Parquet file with a row for each text: its key, how many ids of the file
come before it, its number of ids, and the ids packed into 64-bit words. Files follow each
other in the keys' order, so a file's first id has its place in the whole from the sizes of
the earlier files alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from paystar.llm.wordpack import pack, unpack
from paystar.llm.words import chunks
from paystar.session import scratch_dir

#: Distinct words whose ids an encoder remembers before it starts anew.
REMEMBERED = 1_000_000
#: Marks that end a word's letters or digits; no special token and no short form such as 's has them.
MARKS = b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'


class Encoder:
    """Token ids of texts, with each distinct word encoded once.

    Only for tokenizers that drop white space and never join words across it.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        self.whole = Tokenizer.from_str(tokenizer)
        # A special token is cut out before all else, so it can stand between words that are encoded together.
        special = [(i, t) for i, t in self.whole.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.mark, self.between = (special[0][0], special[0][1].content.encode()) if special else (None, b"")
        # Words of plain letters need no other step than lower case, if the vocabulary's own words show it.
        self.letters = Tokenizer(self.whole.model)
        self.letters.add_special_tokens([t for _, t in special])
        known = [w.encode().title() for w in sorted(self.whole.get_vocab())[:20_000] if w.isascii() and w.isalpha()]
        self.short_cut = all(map(np.array_equal, self._encode(self.whole, known), self._encode(self.letters, [w.lower() for w in known])))
        # Marks after a letter are encoded apart from it, if that is what all marks show.
        ends = [b"word" + MARKS[i:i + 1] for i in range(len(MARKS))]
        (joined, _), (word, _), (marks, _) = (self._encode(self.whole, w) for w in (ends, [b"word"], [e[4:] for e in ends]))
        self.marks = MARKS if np.array_equal(joined, [i for m in marks for i in (*word, m)]) else b""
        self._forget()

    def _encode(self, tokenizer: Tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        if self.mark is None or any(self.between in w for w in words):
            texts = words
        else:
            texts = [self.between.join([*words[a:a + 500], b""]) for a in range(0, len(words), 500)]
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
        ids = np.concatenate((np.zeros(0, np.uint32), *found))
        if texts is words:
            return ids, np.array([len(f) for f in found], np.int64)
        return ids[ids != self.mark], np.diff(np.flatnonzero(ids == self.mark), prepend=-1) - 1

    def _forget(self) -> None:
        # No word is empty, so the empty one stands for the end of a text.
        self.numbers, self.ids, self.sizes = {b"": 0}, np.zeros(1, np.uint32), np.ones(1, np.int64)

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many each text has."""
        words = [t.split() for t in texts]
        if len(self.numbers) > REMEMBERED:
            self._forget()
        new = set().union(*words).difference(self.numbers)
        heads = {w: h for w in new if not w.isalpha() and (h := w.rstrip(self.marks)) != w and h[-1:].isalnum()} if self.marks else {}
        parts = new.difference(heads).union(heads.values(), (w[len(h):] for w, h in heads.items())).difference(self.numbers)
        plain = [w for w in parts if w.isalpha()] if self.short_cut else []
        other = list(parts.difference(plain))
        self._learn(plain, *self._encode(self.letters, [w.lower() for w in plain]))
        self._learn(other, *self._encode(self.whole, other))
        pairs = np.array([self.numbers[p] for w, h in heads.items() for p in (h, w[len(h):])], np.int64)
        ids, sizes = self._ids(pairs)
        self._learn(heads, ids, sizes.reshape(-1, 2).sum(1))
        self.ids[0] = end
        counts = np.array([len(text) + 1 for text in words], np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(chain(text, (b"",)) for text in words)), np.int64, int(counts.sum()))
        out, length = self._ids(number)
        return out, np.diff(np.cumsum(length)[np.cumsum(counts) - 1], prepend=0)

    def _learn(self, words: Iterable[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.sizes), len(self.sizes) + len(sizes))))
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))

    def _ids(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, given by number, one after another, and how many each has."""
        length = self.sizes[number]
        first = (np.cumsum(self.sizes) - self.sizes)[number] - (np.cumsum(length) - length)
        return self.ids[np.repeat(first, length) + np.arange(length.sum())], length


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this process; the words it knows serve later tasks too."""
    return Encoder(tokenizer)


def _cut(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary values."""
    offsets = np.concatenate(([0], np.cumsum(sizes))) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All binary values as one array, and the items of each."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(v) for v in values], np.int64) // np.dtype(kind).itemsize


def write_token_ids(texts: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 2) -> None:
    """Encode every whole text and write the token files to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file that drops white space; it is read once
    and sent to the tasks. ``end`` is appended to each text; special tokens are not added. Rows
    go in ascending order of ``key``, null first, equal keys by their text. A null text is
    empty; an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = texts.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = encoder(shared.value), 0
        for batch in batches:
            bodies = batch.column("body").to_pylist()
            for a, b in chunks(bodies, 4 << 20):
                ids, sizes = known.encode(bodies[a:b], end)
                words, per_text, escaped, escapes = pack(ids, sizes)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(a, b - a), batch.column("file").slice(a, b - a), pa.array(starts), pa.array(sizes),
                                                  _cut(words.astype("<u8"), per_text), _cut(escaped.astype("<u4"), escapes)], names=["key", "file", "before", "n_ids", "words", "escaped"])

    rows = (texts.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"))
            .repartitionByRange("key").sortWithinPartitions("key", "body").select("key", F.spark_partition_id().alias("file"), "body"))
    schema = StructType(rows.select("key").schema.fields + StructType.fromDDL("file int, before long, n_ids long, words binary, escaped binary").fields)
    rows.mapInArrow(run, schema).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The texts of a folder of token files: ``key``, ``start``, ``n_ids`` and ``ids``.

    ``start`` counts the ids of all texts before; ``ids`` are little-endian 32-bit numbers.
    """
    rows = spark.read.parquet(path)
    # One row for each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_ids").alias("size")).select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    placed = rows.join(F.broadcast(files), "file").select("key", (F.col("first") + F.col("before")).alias("start"), "n_ids", "words", "escaped")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, per_text = _joined(batch.column("words"), "<u8")
            sizes = batch.column("n_ids").to_numpy()
            ids = unpack(words, per_text, _joined(batch.column("escaped"), "<u4")[0], sizes)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "start", "n_ids")), _cut(ids.astype("<u4"), sizes)], names=["key", "start", "n_ids", "ids"])

    return placed.mapInArrow(run, StructType(placed.select("key", "start", "n_ids").schema.fields + StructType.fromDDL("ids binary").fields))


def document_tokens(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from its token file.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = scratch_dir(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{source}/documents.parquet"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_ids(spark, path).select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
