"""A Merkle manifest: one digest for a whole table, and for each row a proof that it belongs to it.

Each group of rows is a tree whose nodes have up to WIDTH children; the groups' roots are the
leaves of a last tree. Rows are appended in order, block by block. A finished subtree stays
open until its run of siblings is complete; then the witnesses of all its rows grow by those
siblings. Blocks are aligned with the tree, so their roots are appended to the next level's
blocks in the same way, until one root is left.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.operators.stored import numbered, stored

WIDTH = 16
#: Levels that one task climbs; its block has WIDTH**CLIMB nodes.
CLIMB = 3
PROOF = "array<struct<before: string, after: string>>"


def digest(*columns: str) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its byte count, ``:`` and its text; ``-`` for null."""
    value = lambda c: F.col(f"`{c}`").cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in columns]), 256)


class Witnesses:
    """A tree of ``levels`` levels and runs of ``width`` that grows by appends and keeps every leaf's witness up to date.

    A witness lists, for each closed run from the leaf upwards, the siblings before and after.
    """

    def __init__(self, levels: int, width: int = WIDTH):
        self.width = width
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels)]
        self.of: list[list[tuple[str, str]]] = []
        self.root = ""

    def append(self, leaf: str) -> None:
        self.of.append([])
        self._join(0, leaf, len(self.of) - 1)

    def _join(self, level: int, node: str, first: int) -> None:
        if level == len(self.open):
            self.root = node
            return
        self.open[level].append((node, first))
        if len(self.open[level]) == self.width:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        joined = "".join(node for node, _ in run)
        ends = [first for _, first in run[1:]] + [len(self.of)]
        at = 0
        for (node, first), end in zip(run, ends):
            siblings = (joined[:at], joined[at + len(node):])
            for witness in self.of[first:end]:
                witness.append(siblings)
            at += len(node)
        self._join(level + 1, sha256(joined.encode()).hexdigest(), run[0][1])

    def finish(self) -> Witnesses:
        """Complete the last runs, however few nodes they have."""
        for level in range(len(self.open)):
            if self.open[level]:
                self._complete(level)
        return self


def _grown(table: pa.Table, width: int, climb: int) -> Witnesses:
    """The tree of one block's nodes."""
    levels, n = 0, table.column("size")[0].as_py()
    while n > 1 and levels < climb:
        levels, n = levels + 1, -(-n // width)
    tree = Witnesses(levels, width)
    for leaf in table.sort_by("number").column("digest").to_pylist():
        tree.append(leaf)
    return tree.finish()


def _top(table: pa.Table, width: int, climb: int) -> pa.Table:
    """A block's root as a node of the next level."""
    first = table.slice(0, 1)
    return pa.table([first.column("tree"), pa.array([first.column("block")[0].as_py() + 1]), pa.array([-(-first.column("size")[0].as_py() // width**climb)]), pa.array([_grown(table, width, climb).root])],
                    names=["tree", "number", "size", "digest"])


def _proved(table: pa.Table, above: pa.Table, width: int, climb: int) -> pa.Table:
    """A block's rows with their witnesses, continued by that of the block itself."""
    table = table.sort_by("number")
    over, names = above.to_pylist()[0], ("subroot", "root")
    rest = [(p["before"], p["after"]) for p in over["proof"]]
    paths = [path + rest for path in _grown(table, width, climb).of]
    offsets = [0]
    for path in paths:
        offsets.append(offsets[-1] + len(path))
    steps = [step for path in paths for step in path]
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], names=["before", "after"])
    return pa.table([table.column("row"), *[pa.array([over[c]] * len(table), pa.string()) for c in names], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                    names=["row", *names, "proof"])


def _prove(nodes: DataFrame, finish: Callable, width: int, climb: int) -> DataFrame:
    """Roots and proofs of ``nodes`` (tree, number from 1, size of the tree, digest, row).

    ``finish`` gives the trees' roots (tree, digest) their columns subroot, root and proof.
    """
    nodes = nodes.withColumn("block", F.floor((F.col("number") - 1) / width**climb))
    tops = stored(nodes.select("tree", "block", "number", "size", "digest").groupBy("tree", "block").applyInArrow(
        lambda table: _top(table, width, climb), "tree string, number long, size long, digest string"), "tree-blocks")
    if tops.where("size > 1").isEmpty():
        done = finish(tops.select("tree", "digest")).select("tree", F.lit(0).cast("long").alias("block"), "subroot", "root", "proof")
    else:
        higher = _prove(tops.withColumn("row", F.struct("tree", (F.col("number") - 1).alias("block"))), finish, width, climb)
        done = higher.select("row.tree", "row.block", "subroot", "root", "proof")
    result = StructType(nodes.select("row").schema.fields + StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields)
    return nodes.groupBy("tree", "block").cogroup(done.groupBy("tree", "block")).applyInArrow(
        lambda table, above: _proved(table, above, width, climb), result)


def _over_groups(roots: DataFrame, width: int, climb: int) -> DataFrame:
    """Append the groups' roots, in the groups' order, to one last tree."""
    leaves = numbered(roots, "number", ["tree"], size="size", name="group-roots").select(
        F.lit(None).cast("string").alias("tree"), "number", "size", "digest", F.struct("tree", "digest").alias("row"))
    last = _prove(leaves, lambda top: top.select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")), width, climb)
    return last.select("row.tree", F.col("row.digest").alias("subroot"), "root", "proof")


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", width: int = WIDTH, climb: int = CLIMB) -> DataFrame:
    """For every row: ``row`` (a struct of all input columns), ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds the rows' digests, ``group`` a text and ``order`` the order within a group;
    equal ones follow their digests. Groups are ordered by their text's bytes, null first.
    ``proof`` lists the siblings before and after the row's path, level by level up to the
    root. Repeated rows each have a proof; an empty table gives an empty result. A null digest
    isn't allowed. A group of any size is spread over many tasks of ``width**climb`` rows.
    """
    rows = leaves.select(F.col(f"`{group}`").cast("string").alias("tree"), F.col(f"`{order}`").alias("place"), F.col(f"`{leaf}`").alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    placed = numbered(rows, "number", ["place", "digest"], ["tree"], "size", "leaves")
    return _prove(placed.select("tree", "number", "size", "digest", "row"), lambda roots: _over_groups(roots, width, climb), width, climb)


def folded(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings of a proof, one after another."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)
