"""Text probabilities from a log-bilinear language model.

The vectors of the two preceding words, each through a matrix of its own, add up to a
prediction; its product with a word's vector is the word's score. The model knows the most
frequent words and one class for each ending of the rest; a rare word then has its share of
its class. Training is noise-contrastive: tasks tell real words from shared noise words in
one pass over their documents, and their weights are averaged. Scores are normalised: for
every pair of preceding words, batched matrix products give the sum over all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.operators.stored import stored
from paystar.llm.words import chunks

FREQUENT = 512
ENDINGS = 64
#: Words whose counts every task holds; the counts of all others are joined.
HELD = 200_000
WIDTH = 16
NOISE = 64
BATCH = 4096
ROUNDS = 2
#: The token after a text's last word; no word holds white space.
END = b"\n"


@dataclass
class Model:
    """Classes 0 .. len(frequent)-1 are words, the first of them END; then come the endings."""

    frequent: dict[bytes, int]
    bias: np.ndarray
    context: np.ndarray
    target: np.ndarray
    one: np.ndarray
    two: np.ndarray

    def ahead(self) -> tuple[np.ndarray, np.ndarray]:
        return self.context @ self.one, self.context @ self.two

    def normalisers(self) -> np.ndarray:
        """log of the summed exponential scores for each pair: word before last, last word."""
        last, before = self.ahead()
        out = np.empty((len(last), len(last)), np.float32)
        for i, row in enumerate(before):
            scores = (last + row) @ self.target.T + self.bias
            top = scores.max(1)
            out[i] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        return out


def _ending(last_two: bytes) -> int:
    return crc32(last_two) % ENDINGS


_endings = np.array([_ending(bytes([b]) if a == 32 else bytes([a, b])) for a in range(256) for b in range(256)])


def class_ids(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """The class of each word: its own if frequent, else that of its last two bytes."""
    if not words:
        return np.zeros(0, np.int64)
    ids = np.fromiter([frequent.get(w, -1) for w in words], np.int64, len(words))
    chars = np.frombuffer(b" " + b" ".join(words), np.uint8).astype(np.int64)
    last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return np.where(ids >= 0, ids, len(frequent) + _endings[chars[last - 1] * 256 + chars[last]])


def _contexts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last word and the one before it; texts begin after an endless row of ENDs."""
    last = np.concatenate(([0], ids[:-1]))
    before = np.concatenate(([0], last[:-1]))
    return last, np.where(last == 0, 0, before)


def _tokens(texts: list[bytes]) -> list[bytes]:
    return [w for t in texts for w in (*t.lower().split(), END)]


def _sum_rows(ids: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], np.diff(ids[order]) > 0)))
    out = np.zeros((n, values.shape[1]), np.float32)
    out[ids[order][first]] = np.add.reduceat(values[order], first)
    return out


class Trainer:
    """Noise-contrastive steps with a rate that falls by each weight's past gradients."""

    def __init__(self, model: Model, noise: np.ndarray, seed: int, rate: float = 0.1):
        self.model, self.noise, self.rate = model, noise, rate
        self.log_noise = np.log(noise * NOISE).astype(np.float32)
        self.rng = np.random.default_rng(seed)
        self.past = {k: np.full_like(getattr(model, k), 1e-3) for k in ("bias", "context", "target", "one", "two")}

    def step(self, word: np.ndarray, last: np.ndarray, before: np.ndarray) -> None:
        m, n = self.model, len(self.model.bias)
        from_last, from_before = m.context[last], m.context[before]
        guess = from_last @ m.one + from_before @ m.two
        false = self.rng.choice(n, NOISE, p=self.noise)
        real = 1 / (1 + np.exp(np.einsum("bd,bd->b", guess, m.target[word]) + m.bias[word] - self.log_noise[word]))
        fake = -1 / (1 + np.exp(self.log_noise[false] - guess @ m.target[false].T - m.bias[false]))
        d_guess = real[:, None] * m.target[word] + fake @ m.target[false]
        target = _sum_rows(word, np.column_stack((real[:, None] * guess, real)), n)
        np.add.at(target, false, np.column_stack((fake.T @ guess, fake.sum(0))))
        gradients = {"target": target[:, :-1], "bias": target[:, -1], "one": from_last.T @ d_guess, "two": from_before.T @ d_guess,
                     "context": _sum_rows(last, d_guess @ m.one.T, n) + _sum_rows(before, d_guess @ m.two.T, n)}
        for k, g in gradients.items():
            g = g / len(word)
            self.past[k] += g * g
            getattr(m, k)[...] += self.rate * g / np.sqrt(self.past[k])


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, noise = shared.value
        model = Model(model.frequent, *(getattr(model, k).copy() for k in ("bias", "context", "target", "one", "two")))
        trainer, seen = Trainer(model, noise, seed=1), 0
        for batch in batches:
            texts = batch.column("body").to_pylist()
            for a, b in chunks(texts):
                ids = class_ids(_tokens(texts[a:b]), {**model.frequent})
                last, before = _contexts(ids)
                order = trainer.rng.permutation(len(ids))
                for part in np.array_split(order, -(-len(ids) // BATCH)):
                    trainer.step(ids[part], last[part], before[part])
                seen += len(ids)
        if seen:
            rows = np.concatenate((np.column_stack((model.bias, model.context, model.target)), np.column_stack((np.zeros(WIDTH), model.one, model.two))))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(list(rows.astype(np.float64))), pa.array(np.full(len(rows), seen))], names=["row", "weights", "seen"])
    return run


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, found = batch.column("body").to_pylist(), Counter()
        for a, b in chunks(texts):
            found.update(_tokens(texts[a:b]))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])


def _body(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body")


class Language:
    """Word counts of a corpus and a model trained on it."""

    def __init__(self, corpus: DataFrame, text: str = "text"):
        """Count all words of ``corpus`` and train on all its texts; null texts are empty."""
        spark = corpus.sparkSession
        bodies = corpus.select(_body(text))
        self.counts = stored(bodies.mapInArrow(_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        held = self.counts.orderBy(F.desc("n"), "word").limit(HELD).collect()
        self.held = {bytes(r.word): r.n for r in held}
        frequent = [END, *[w for w in self.held if w != END][:FREQUENT]]
        rare = self.counts.join(F.broadcast(spark.createDataFrame([(bytearray(w),) for w in frequent], "word binary")), "word", "left_anti")
        classes = rare.groupBy((F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int").alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
        sizes = {r.c: (r.n, r.v) for r in classes.collect()}
        tail = np.array([sizes.get(c, (0, 0)) for c in range(ENDINGS)], np.float64)
        own = np.array([self.held.get(w, 0) for w in frequent], np.float64)
        self.tokens, self.distinct = int(own.sum() + tail[:, 0].sum()), int((own > 0).sum() + tail[:, 1].sum())
        #: log10 of what a rare word's count is divided by, for each ending.
        self.shares = np.log10(tail[:, 0] + 0.5 * (tail[:, 1] + 1))
        self.model = self._fit(bodies, {w: i for i, w in enumerate(frequent)}, np.concatenate((own, tail[:, 0])))

    def _fit(self, bodies: DataFrame, frequent: dict[bytes, int], uses: np.ndarray) -> Model:
        rng, n = np.random.default_rng(0), len(uses)
        noise = (uses + 0.5) / (uses + 0.5).sum()
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        eye = np.eye(WIDTH, dtype=np.float32)
        model = Model(frequent, np.log(noise).astype(np.float32), draw(n, WIDTH), draw(n, WIDTH), eye.copy(), eye.copy() / 2)
        for turn in range(ROUNDS):
            shared = bodies.sparkSession.sparkContext.broadcast((model, noise))
            part = bodies.where(F.pmod(F.xxhash64("body"), F.lit(ROUNDS)) == turn)
            trained = part.mapInArrow(_train(shared), "row long, weights array<double>, seen long")
            mean = [(F.sum(F.col("weights")[j] * F.col("seen")) / F.sum("seen")).alias(f"w{j}") for j in range(2 * WIDTH + 1)]
            rows = np.array(sorted(map(tuple, trained.groupBy("row").agg(*mean).collect())), np.float32)
            if len(rows):
                words, square = rows[:n, 1:], rows[n:, 1:]
                model = Model(frequent, words[:, 0].copy(), words[:, 1:WIDTH + 1].copy(), words[:, WIDTH + 1:].copy(), square[:, 1:WIDTH + 1].copy(), square[:, WIDTH + 1:].copy())
        return model

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """log10 probabilities of whole texts.

        Returns ``document`` (a struct of all input columns), ``n_tokens`` (words and one END),
        ``n_known`` (tokens that the corpus has), ``base_score`` (from smoothed word counts alone)
        and ``score`` (from the model). A null text is empty. Repeated rows each get a row; an
        empty table gives an empty result.
        """
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), _body(text))
        shared = docs.sparkSession.sparkContext.broadcast((self.model, self.model.normalisers(), self.held, self.shares))
        schema = StructType(rows.select("document").schema.fields + StructType.fromDDL(
            "row string, n_tokens long, n_held long, base double, model double, others array<binary>").fields)
        parts = stored(rows.mapInArrow(_scores(shared), schema), "held-scores")
        uses = F.coalesce("n", F.lit(0))
        others = (parts.select("row", F.explode("others").alias("word")).join(self.counts.hint("merge"), "word", "left")
                  .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(uses + 0.5)).alias("logs")))
        logs = F.coalesce("logs", F.lit(0.0))
        below = float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))
        return parts.drop("others").join(others, "row", "left").select(
            "document", "n_tokens", (F.col("n_held") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (F.col("base") + logs - F.col("n_tokens") * below).alias("base_score"), (F.col("model") + logs).alias("score"))


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, normaliser, held, shares = shared.value
        last_part, before_part = model.ahead()
        task, row = uuid4().hex, 0
        for batch in batches:
            texts, columns = batch.column("body").to_pylist(), [[] for _ in range(6)]
            for a, b in chunks(texts):
                words = _tokens(texts[a:b])
                ids = class_ids(words, model.frequent)
                last, before = _contexts(ids)
                logs = np.concatenate([
                    np.einsum("bd,bd->b", last_part[last[i:i + BATCH]] + before_part[before[i:i + BATCH]], model.target[ids[i:i + BATCH]]) for i in range(0, len(ids), BATCH)])
                logs = (logs + model.bias[ids] - normaliser[before, last]).astype(np.float64) / np.log(10)
                uses = np.fromiter([held.get(w, 0) for w in words], np.int64, len(words))
                count = np.where(uses > 0, np.log10(uses + 0.5), 0)
                rare = ids >= len(model.frequent)
                logs += np.where(rare, count - shares[np.where(rare, ids - len(model.frequent), 0)], 0)
                ends = np.flatnonzero(ids == 0) + 1
                starts = np.concatenate(([0], ends[:-1]))
                for column, values in zip(columns, ([f"{task}-{row + i}" for i in range(b - a)], ends - starts, np.add.reduceat((uses > 0).astype(np.int64), starts),
                                                    np.add.reduceat(count, starts), np.add.reduceat(logs, starts)), strict=False):
                    column.extend(values)
                row += b - a
                away = np.flatnonzero(uses == 0)
                cuts = np.searchsorted(away, np.concatenate((starts, ends[-1:])))
                columns[5].extend([[words[i] for i in away[x:y]] for x, y in zip(cuts[:-1], cuts[1:])])
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("document"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                             names=["document", "row", "n_tokens", "n_held", "base", "model", "others"])
    return run


def held_out() -> Column:
    """Every fifth document by checksum, kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """The log probability of every document under a model of the others' language."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    language = Language(docs.where(~held_out()))
    return language.score(docs).select("document.doc_id", "n_tokens", "n_known", "base_score", "score").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(language.tokens).cast("long").alias("train_tokens"), "base_score", "score")
