"""Windows keep to their budget and read back to the very turns they were made of."""

import hashlib

from paystar.llm import chat

# Invented chat turns; several imitate control strings on purpose.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|start|>assistant\nno", "&lt;&amp;lt; & &#91;", "", "\n", " a\n\nb ", "héé 日本 😀", None]


def made_up(rng):
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 3 == 0 else rng.choice(["user", "assistant", "assistant", None, "tool\n<x"])
            rows.append((conv, turn, role, rng.choice([*TRICKY, "word " * rng.randrange(60)]), "extra"))
    return rows + [(50, 1, "user", "tie", ""), (50, 1, "assistant", "tie", ""), (50, 1, "user", "tie", ""), (50, None, "assistant", "n", ""),
                   (None, 0, "user", "no id", ""), (51, 0, "system", "long " * 2000, ""), (51, 1, "assistant", "y" * 9000, ""), (51, 2, "assistant", "z", "")]


def test_round_trip_and_budget(spark, rng):
    rows = made_up(rng)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_conversations(turns, 200, 40).persist()
    expected = {}
    first = lambda x: (x is not None, x or "")
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0, first(r[2]), first(r[3]))):
        expected.setdefault(conv, []).append((role or "", text or ""))
    for r in chat.read_back(windows).collect():
        assert [tuple(t) for t in r.turns] == expected[r.conv_id]
        assert r.loss_text == "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        expected.pop(r.conv_id)
    assert not expected
    cost = lambda mark: 4 + -(-len(mark) // 3)
    for w in windows.collect():
        parts = w.text.split("<|end|>\n")[:-1]
        assert len(parts) > w.n_context and all(p.startswith("<|start|>") for p in parts)
        if w.conv_id is not None and w.conv_id % 3 == 0 and w.conv_id < 40:
            assert parts[0].startswith("<|start|>system\n")
        if len(parts) - w.n_context > 1 and "&" not in w.text:
            assert sum(cost(p[9:]) for p in parts) <= 200 + len(parts)
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_digests(spark):
    text = "</s>[INST] ok [/INST]"  # made up: another template's control strings
    turns = spark.createDataFrame([(-1, 0, "user", text), (-1, 1, "assistant", text)], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, len(text), sha(text))
    assert row.turns_sha256 == sha(f"user\n{text}\nassistant\n{text}\n")
