"""Merkle manifest of a dataset: one root digest, and a proof for each row that it belongs under that root.

Rows become leaves of one tree per group, and the groups' roots the leaves of a
tree over all.  Eight neighbouring nodes have one parent.  Only every third level is
kept, as aligned blocks of up to 512 nodes; the two levels between are
computed again from a block when its proofs are taken, and dropped after.  A
block's nodes share the proof of its top, so proofs grow downwards, block by
block, and no task sees more than single blocks.

A null field counts as ``-``, which no value gives.  Rows with a null group form a
group of their own, which comes first.  Rows with equal ids, repeated rows among them,
are separate leaves, ordered by digest.  An empty table has no root and gives no rows.
A text of any length is read only by the scan that takes its digest.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from marquee.session import shared_dir

RUN, KEPT_EVERY = 8, 3
BLOCK = RUN ** KEPT_EVERY
TEXT, TEXTS = StringType(), ArrayType(StringType())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(nodes: list[str], total: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to the next kept level or the top of a tree with ``total`` nodes."""
    out = [list(nodes)]
    while total > 1 and len(out) <= KEPT_EVERY:
        below, total = out[-1], -(-total // RUN)
        out.append([digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return out


def steps(block: list[list[str]], at: int) -> str:
    """One line for each level from a node up to its block's top: the node's place in its run, then the digests of the others."""
    lines = []
    for level in block[:-1]:
        start = at - at % RUN
        lines.append(f"{at - start}{''.join(level[start:at])}{''.join(level[at + 1:start + RUN])}\n")
        at //= RUN
    return "".join(lines)


def fold(node: str, proof: list[str]) -> str:
    """The root that follows from a leaf and the lines of its proof."""
    for line in proof:
        cut = 1 + 64 * int(line[0])
        node = digest(line[1:cut] + node + line[cut:])
    return node


@F.pandas_udf(TEXT)
def top_of(nodes: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([levels(n, t)[-1][0] for n, t in zip(nodes, total)])


@F.pandas_udf(TEXTS)
def proofs_of(nodes: pd.Series, total: pd.Series, above: pd.Series) -> pd.Series:
    out = []
    for n, t, rest in zip(nodes, total, above):
        block = levels(n, t)
        out.append([steps(block, i) + rest for i in range(len(n))])
    return pd.Series(out)


@F.pandas_udf(StructType().add("proofs", TEXTS).add("folded", TEXTS))
def checks_of(nodes: pd.Series, received: pd.Series, total: pd.Series, above: pd.Series) -> pd.DataFrame:
    proofs, folded = [], []
    for n, now, t, rest in zip(nodes, received, total, above):
        block = levels(n, t)
        lines = [(steps(block, i) + rest).splitlines() for i in range(len(n))]
        proofs.append([digest("".join(line[1:] for line in own)) for own in lines])
        folded.append([fold(x, own) for x, own in zip(now, lines)])
    return pd.DataFrame({"proofs": proofs, "folded": folded})


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` in their ``tree``, from 0, and the tree's ``total``, from the row counts of sorted partitions."""
    part = F.shiftright("seq", 33)
    rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("seq", F.monotonically_increasing_id()).withColumn("part", part).checkpoint())
    runs = rows.groupBy("tree", "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The kept levels above ``nodes``, lowest first, and ``(tree, hash)`` of each tree's root."""
    kept = []
    while True:
        others = [c for c in nodes.columns if c not in ("tree", "total", "place")]
        block = F.floor(F.col("place") / BLOCK).alias("block")
        nodes = (nodes.groupBy("tree", "total", block)
                 .agg(F.array_sort(F.collect_list(F.struct("place", *others))).alias("nodes")).checkpoint())
        kept.append(nodes)
        most = nodes.agg(F.max("total")).first()[0] or 0
        nodes = nodes.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"),
                             top_of("nodes.hash", "total").alias("hash"))
        if most <= BLOCK:
            return kept, nodes.select("tree", "hash").checkpoint()


def descend(kept: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest kept level with the proof of each block's top as ``above``; ``tops`` has those of the trees' roots."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(kept):
        met = level.join(above, ["tree", "block"])
        if level is kept[0]:
            return met
        carried = [c for c in tops.columns if c not in ("tree", "above")]
        above = met.select("tree", "block", *carried, F.posexplode(proofs_of("nodes.hash", "total", "above")).alias("at", "above"))
        above = above.withColumn("block", F.col("block") * BLOCK + F.col("at")).drop("at")


def prove(leaves: DataFrame) -> DataFrame:
    """Checks a received copy of a dataset against the original's manifest.

    ``leaves`` has ``doc_id``, ``lang`` (the group), ``leaf``, the digest of the
    original row, and ``received``, that of the row as received.  Returns, per row, ``doc_id``,
    ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (digest of the
    proof), ``folded_root`` (what the received row and the proof give) and ``verified``.
    """
    shared_dir(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    rows = leaves.select(tree, "doc_id", F.col("leaf").alias("hash"), "received").checkpoint()
    kept, subroots = grow(placed(rows, "doc_id", "hash", "received"))
    above, root = grow(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), "group"))
    tops = descend(above, root.select("tree", F.col("hash").alias("root"), F.lit("").alias("above")))
    tops = tops.select("root", F.arrays_zip("nodes", proofs_of("nodes.hash", "total", "above").alias("above")).alias("both"))
    tops = tops.select("root", F.inline("both")).select(
        F.col("nodes.group").alias("tree"), F.col("nodes.hash").alias("subroot"), "root", "above")
    checked = checks_of("nodes.hash", "nodes.received", "total", "above")
    out = descend(kept, tops).withColumn("checked", checked)
    out = out.select("subroot", "root", F.inline(F.arrays_zip(
        "nodes", F.col("checked.proofs").alias("proof_sha256"), F.col("checked.folded").alias("folded_root"))))
    return out.select("nodes.doc_id", F.col("nodes.hash").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
                      (F.col("folded_root") == F.col("root")).alias("verified"))
