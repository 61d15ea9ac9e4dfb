"""Fingerprints that keep edit distance: a randomised embedding into Hamming space, then sampled bits.

All texts share random walks: at each step a random bit of (step, character)
says whether to move on in the text, and the character under the walk is the
output.  Walks that an edit has parted soon meet again, so few edits change few
outputs.  The fingerprint samples 64 bits of the output in each octave of its
length, so texts of any length compare over their whole length.

Null texts count as empty and have an empty fingerprint, which is fully alike
only to itself.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD, OCTAVES, CELLS = 1024, 31, 4_000_000
_random = np.random.default_rng(2024)
_moves = _random.integers(0, 2, (256, 2 * PERIOD)).astype(bool)
_moves[:, PERIOD:] = _moves[:, :PERIOD]
# Steps that the walk stays on a character, from each step of the period.
STAY = np.stack([_moves[:, s:s + PERIOD].argmax(1) + 1 for s in range(PERIOD)], 1).astype(np.int32).ravel()
PLACES = np.sort(_random.random((OCTAVES, 64)), 1) + 1
BITS = _random.permutation(np.arange(256) % 2).astype(bool)


def fingerprints(texts: list[str]) -> list[list[int]]:
    """For each text, one signed 64-bit word for each octave of its embedding."""
    codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts]
    codes = [((c ^ (c >> 8)) & 255).astype(np.uint8) for c in codes]
    out: list[list[int]] = [[] for _ in texts]
    order = [i for i in sorted(range(len(texts)), key=lambda i: -len(codes[i])) if len(codes[i])]
    while order:
        longest = len(codes[order[0]])
        group, order = order[:max(1, CELLS // longest)], order[max(1, CELLS // longest):]
        sizes = np.array([len(codes[i]) for i in group])
        text = np.zeros((longest, len(group)), np.uint8)
        for column, i in enumerate(group):
            text[:sizes[column], column] = codes[i]
        ends, at = np.zeros(text.shape, np.int32), np.zeros(len(group), np.int32)
        live = np.searchsorted(-sizes, -np.arange(longest), "left")
        for step in range(longest):
            n = live[step]
            at[:n] += STAY[text[step, :n].astype(np.int32) * PERIOD + (at[:n] & (PERIOD - 1))]
            ends[step, :n] = at[:n]
        for column, i in enumerate(group):
            own = np.ascontiguousarray(ends[:sizes[column], column])
            octaves = int(own[-1]).bit_length()
            places = (PLACES[:octaves] * 2.0 ** np.arange(octaves)[:, None]).astype(np.int64) - 1
            under = np.searchsorted(own, places.ravel(), "right")
            bits = np.append(BITS[codes[i]], False)[under].reshape(octaves, 64)
            out[i] = np.packbits(bits, axis=1).view(">i8").ravel().tolist()
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns with a fingerprint column for each text column; ``columns`` maps text to fingerprint."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = [pa.array(fingerprints([t or "" for t in part.column(c).to_pylist()]), pa.list_(pa.int64())) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), *made], [*keep, *columns.values()])

    rows = docs.select(*keep, *columns)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return rows.mapInArrow(tasks, ", ".join(kinds + [f"`{c}` array<long>" for c in columns.values()]))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: agreement of two fingerprints beyond chance, octaves weighing as much as the text they cover."""
    weight = lambda i: F.pow(F.lit(2.0), i)
    parts = F.zip_with(a, b, lambda x, y: F.coalesce(F.lit(64) - F.bit_count(x.bitwiseXOR(y)), F.lit(32)))
    got = F.aggregate(F.transform(parts, lambda p, i: p * weight(i)), F.lit(0.0), lambda s, x: s + x)
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.greatest(F.lit(0.0), got / (F.lit(32.0) * (weight(most) - 1)) - 1))


def near_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``(a, b, distance)``: documents and the first document of a shared band within ``1 - least`` edits per character."""
    made = add_fingerprints(docs, {"text": "print"}, ["doc_id"]).where(F.size("print") > 0)
    # Eight bands of eight bits from the octave that covers the most text, and from the one before it.
    band = F.explode(F.flatten(F.transform(F.array(F.size("print"), F.size("print") - 1), lambda o: F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda i: F.xxhash64(o, i, F.substring(F.hex(F.get("print", o - 1)), i * 2 + 1, F.lit(2)))))))
    bands = made.select("doc_id", band.alias("band"))
    first = bands.groupBy("band").agg(F.min("doc_id").alias("a"))
    pairs = bands.join(first, "band").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    one, other = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), docs.select(F.col("doc_id").alias("b"), F.col("text").alias("tb"))
    longest = F.greatest(F.length("ta"), F.length("tb"))
    return (pairs.join(one, "a").join(other, "b").where(F.abs(F.length("ta") - F.length("tb")) <= (1 - least) * longest)
            .withColumn("distance", F.levenshtein("ta", "tb")).where(F.col("distance") <= (1 - least) * longest).select("a", "b", "distance"))
