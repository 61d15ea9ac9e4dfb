"""Sums over the users that items share, the step that iterative methods on users and items repeat.

Users are packed once into blocks of a few bytes per pair, which stay where they
are.  In each step every block receives one number per item and returns one
number per item, so what is shuffled grows with the items times the blocks and
not with the pairs.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

SLICES = 64


def _pack(pairs_per_piece: int):
    """Turns users with their items into pieces: the distinct items, each pair's place among them, and pairs per user."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch["items"].str.len().to_numpy()
            for _, users in batch.groupby(np.cumsum(sizes) // pairs_per_piece):
                ids, code = np.unique(np.concatenate(users["items"].to_numpy()), return_inverse=True)
                out = io.BytesIO()
                for a in (ids, code.astype(np.min_scalar_type(len(ids))), users["items"].str.len().to_numpy("int32")):
                    np.save(out, a)
                yield pd.DataFrame({"number": [number], "n": [len(code)], "packed": [out.getvalue()]})
                number += 1
    return pack


class SharedUsers:
    """The relation of ``pairs``, in which repeated pairs count once."""

    def __init__(self, pairs: DataFrame, user: str, item: str, pairs_per_block: int = 16_000_000, pairs_per_piece: int = 1_000_000):
        shared_dir(pairs.sparkSession)
        users = pairs.where(F.col(user).isNotNull() & F.col(item).isNotNull()).groupBy(user).agg(F.collect_set(F.col(item).cast("bigint")).alias("items"))
        pieces = users.select("items").mapInPandas(_pack(pairs_per_piece), "number bigint, n bigint, packed binary").checkpoint()
        n_pieces, n_pairs = pieces.agg(F.count("*"), F.sum("n")).first()
        n_blocks = max(math.ceil((n_pairs or 0) / pairs_per_block), min(8, n_pieces), 1)
        self.item = item
        self.blocks = pieces.select(F.pmod("number", F.lit(n_blocks)).cast("int").alias("block"), "packed").repartition(n_blocks, "block").persist()
        self.blocks.count()  # Only a filled cache is known to be dealt by block, so that no step deals it again.
        self.every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

    def release(self) -> None:
        """Free the blocks once no more totals are needed."""
        self.blocks.unpersist()

    def totals(self, items: DataFrame, value: str | Column, of_user: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda total, n: total) -> DataFrame:
        """``(item, total)``: per item, the sum over its users of ``of_user(sum of the user's items' values, number of its items)``.

        ``items`` has one row per item; a missing one has the value 0.
        """
        cell = F.struct(F.col(self.item).cast("bigint").alias("i"), (F.col(value) if isinstance(value, str) else value).cast("double").alias("v"))
        slices = items.select(cell.alias("c")).groupBy(F.pmod(F.xxhash64("c.i"), F.lit(SLICES)).alias("slice")).agg(F.collect_list("c").alias("c"))
        sent = slices.select(F.col("c.i").alias("ids"), F.col("c.v").alias("values"), self.every_block)

        def add(pieces: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
            if not len(pieces) or not len(sent):
                return pd.DataFrame({"item": [], "total": []})
            known, values = (np.concatenate(sent[c].to_numpy()) for c in ("ids", "values"))
            order = np.argsort(known)
            known, values = known[order], values[order]
            found = []
            for packed in pieces["packed"]:
                source = io.BytesIO(packed)
                ids, code, sizes = (np.load(source) for _ in range(3))
                at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                of_item = np.where(known[at] == ids, values[at], 0.0)
                sums = np.add.reduceat(of_item[code], np.cumsum(sizes) - sizes)
                found.append((ids, np.bincount(code, np.repeat(of_user(sums, sizes), sizes), len(ids))))
            ids, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            return pd.DataFrame({"item": ids, "total": np.bincount(place, np.concatenate([f[1] for f in found]), len(ids))})

        parts = self.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(add, "item bigint, total double")
        return parts.groupBy(F.col("item").alias(self.item)).agg(F.sum("total").alias("total"))
