"""Conversations as training texts of bounded size with a loss mask.

A running sum of turn tokens cuts each conversation into windows at turn borders. A window
starts with the system turn and a limited stretch of the turns before it, repeated as
context; only assistant texts that are new in a window carry loss, so each counts once.

A turn reads ``<|start|>role\\ntext<|end|>\\n``. Inside roles and texts ``&``, ``<`` and ``[``
become ``&amp;``, ``&lt;`` and ``&#91;``, so no text can imitate a control string of this or
another template, and reading back restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
START, END = "<|start|>", "<|end|>\n"


def turn_tokens(text: Column) -> Column:
    """An upper estimate of a turn's tokens: one for three characters, and four for its marks."""
    return (F.ceil(F.char_length(text) / 3) + 4).cast("long")


def escape(text: Column) -> Column:
    for plain, coded in (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in (("[", "&#91;"), ("<", "&lt;"), ("\n", "&#10;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (from 1), ``n_context`` (leading turns repeated from
    earlier windows), ``text`` and ``loss`` (start and length in code points of each new
    assistant text). A window keeps within ``window_tokens``, unless a single turn or the
    system turn is longer, which then stays whole. Turns are ordered by number, role and text,
    nulls first; equal rows each count. A null role or text is empty; rows without a conv_id
    form one conversation. Other input columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("cost", turn_tokens(F.col("text")) + F.ceil(F.char_length("role") / 3))
            .withColumn("number", F.row_number().over(order))
            .withColumn("end", F.sum("cost").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("end") - F.col("cost"))
            .withColumn("first", F.first(F.struct("role", "text", "cost")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    is_system = F.col("first.role") == "system"
    rows = rows.withColumn("room", F.greatest(F.lit(2), F.lit(window_tokens - history_tokens) - F.when(is_system, F.col("first.cost")).otherwise(0)))
    # Turns of up to half the room that begin in the same half fit together; a longer one stands alone.
    rows = rows.withColumn("half", F.floor(F.col("before") * 2 / F.col("room"))).withColumn("long", F.col("cost") * 2 > F.col("room"))
    fresh = (F.col("number") == 1) | F.col("long") | F.lag("long").over(order) | (F.col("half") != F.lag("half").over(order))
    earlier = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history_tokens, -1)
    rows = rows.withColumn("fresh", fresh).withColumn("window", F.sum(F.col("fresh").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("history", F.collect_list(F.struct("number", "role", "text")).over(earlier))

    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("number", "role", "text"))).alias("turns"),
        F.min_by("history", "number").alias("history"), F.first("first").alias("first"))
    repeated = F.when(is_system & (F.col("window") > 1), F.concat(
        F.array(F.struct(F.lit(1).alias("number"), F.col("first.role").alias("role"), F.col("first.text").alias("text"))),
        F.filter("history", lambda x: x["number"] > 1))).otherwise(F.array_sort("history"))
    marked = lambda loss: lambda x: F.struct(
        F.concat(F.lit(START), F.replace(escape(x["role"]), F.lit("\n"), F.lit("&#10;")), F.lit("\n")).alias("head"),
        escape(x["text"]).alias("body"), (F.lit(loss) & (x["role"] == "assistant")).alias("loss"))
    pieces = windows.select("conv_id", "window", F.size(repeated).alias("n_context"),
                            F.concat(F.transform(repeated, marked(False)), F.transform("turns", marked(True))).alias("pieces"))
    spans = F.expr(f"""aggregate(pieces,
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,length:int>>)),
        (s, p) -> named_struct(
            'at', s.at + char_length(p.head) + char_length(p.body) + {len(END)},
            'spans', if(p.loss, concat(s.spans, array(named_struct('start', s.at + char_length(p.head), 'length', char_length(p.body)))), s.spans)),
        s -> s.spans)""")
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return pieces.select("conv_id", "window", "n_context", text.alias("text"), spans.alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Restore each conversation from its windows.

    Returns ``conv_id``, ``turns`` (role and text of every turn, in order), ``loss_text`` (all
    text under the loss mask, joined) and ``formatted_chars`` (code points of its windows).
    """
    marks = F.filter(F.split("text", r"<\|end\|>\n"), lambda x: x != "")
    turn = lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.substring(x, F.locate("\n", x) + 1, F.lit(1 << 30))).alias("text"))
    under = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.slice(F.transform(marks, turn), F.col("n_context") + 1, F.size(marks)).alias("turns"),
                          under.alias("loss"), F.char_length("text").cast("long").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.loss", "").alias("loss_text"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what the output holds."""
    restored = read_back(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return restored.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
                           F.char_length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
                           "formatted_chars")
