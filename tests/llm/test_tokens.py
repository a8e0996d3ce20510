"""Packed ids come back unchanged, and files hold what the tokenizer gives for whole texts."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystar.llm.tokens import Encoder, read_token_ids, write_token_ids
from paystar.llm.wordpack import COUNTS, pack, unpack


def test_round_trip():
    rng = np.random.default_rng(5)
    for top in (1, 2, 9, 300, 49_408, 1 << 20, 1 << 32):
        sizes = rng.integers(0, 200, 50)
        ids = (rng.random(sizes.sum()) ** 3 * top).astype(np.uint32)
        words, per_text, escaped, escapes = pack(ids, sizes)
        assert (unpack(words, per_text, escaped, sizes) == ids).all()
        assert per_text.sum() == len(words) and escapes.sum() == len(escaped)
    edges = np.array([0, 2**20 - 3, 2**20 - 2, 2**20 - 1, 2**32 - 1], np.uint32)
    assert (unpack(*pack(edges, np.array([5]))[:3], np.array([5])) == edges).all()
    few = np.zeros(0, np.uint32)
    assert len(unpack(*pack(few, np.array([0, 0]))[:3], np.array([0, 0]))) == 0
    assert len(pack(np.zeros(600, np.uint32), np.array([600]))[0]) == 600 / COUNTS[0]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up odd texts: controls, combining marks, final sigma, special tokens, other spaces.
ODD = ["", " \n", "It's  OK, isn't it?!", "a\x1cb c\x85d\xa0e f", " ̈x é ́", "ΟΔΟΣ ΟΔΟΣ. Σ", "<|endoftext|>x <|startoftext|> <|endoftext|", "İstanbul ǅ ﬁ ① 12½ 日本語 🙂🙂 ﻿",
       "'s't 're 'S", "it's. rock', a'. 12. x_y_ é. ab<|endoftext|>. <|endoftext|. A-B- (x) [1]! '.", "x" * 3000, "\x00 \x7f\x0b\x0c\r\t", "한글 ᄒ ᅡ ᆫ"]


def test_words_encode_like_whole_texts(rng):
    letters = list("aAbé'’ .,\n\t19́Σσß中\x1f\x85")
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(2000)]
    with open(tokenizer_path(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    plain = Tokenizer.from_file(tokenizer_path())
    for part in (texts[:3], texts[3:1000], texts[1000:], []):
        ids, sizes = encoder.encode([t.encode() for t in part], 2)
        want = [e.ids + [2] for e in plain.encode_batch(part, add_special_tokens=False)]
        assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_files_keep_order(spark, tmp_dir, rng):
    texts = ODD + [None] + [" ".join(rng.choice(["one", "two", "Three,"]) for _ in range(rng.randrange(300))) for _ in range(400)]
    rows = [(i * 37 % 1000, t, "x") for i, t in enumerate(texts)] + [(None, "last", None), (5, "same", ""), (5, "same", "")]
    df = spark.createDataFrame(rows, "id long, body string, start string").repartition(6)
    write_token_ids(df, os.path.join(tmp_dir, "ids"), tokenizer_path(), "id", "body")
    got = read_token_ids(spark, os.path.join(tmp_dir, "ids")).orderBy("start").collect()
    plain, want, start = Tokenizer.from_file(tokenizer_path()), [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(r.key, r.start, r.n_ids, bytes(r.ids)) for r in got] == want
    write_token_ids(df.where(F.lit(False)), os.path.join(tmp_dir, "none"), tokenizer_path(), "id", "body")
    assert read_token_ids(spark, os.path.join(tmp_dir, "none")).count() == 0
