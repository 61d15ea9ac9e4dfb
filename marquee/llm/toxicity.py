"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

One model is fitted on texts labelled toxic, one on ordinary texts.  A word's
probability backs off from its pair with the word before to its number of
distinct left neighbours in the class, and from there to the same number over
both classes, so a rare word that neither class explains favours neither.
A text is scored by its most toxic passage: the greatest difference of the two
log-likelihoods per ``SPAN`` words, where only evident words count and none alone
decides, mapped to 0..1 by a logistic curve fitted on labelled rows that the
models have not seen.

The models are fitted on at most ``sample`` labelled rows, chosen by a hash of
the id; counts up to ``DISCOUNT`` are left to the backoff.  Null and empty texts score as
a text of neutral words.  Null labels are ignored, other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import WordHashes, slices

# The discount and the limits below were chosen by cross-validation among rows outside the held-out fifth.
DISCOUNT, SPAN, SAMPLE = 2, 100, 12_000
# Log ratios under the first say nothing about a word; those over the second count no more than it.
EVIDENT, DECISIVE = 2.0, 3.0
WORDS = r"[^\p{L}\p{N}]+"


@dataclass
class Model:
    """Sorted word and pair hashes with, for each class (ordinary, toxic), their probabilities."""

    words: np.ndarray       # hashes of words
    backoff: np.ndarray     # (2, words + 1) probability from neighbour counts; the last entry is an unknown word
    weight: np.ndarray      # (2, words + 1) share of a context's mass left to the backoff
    pairs: np.ndarray       # hashes of word pairs
    seen: np.ndarray        # (2, pairs + 1) discounted probability of a pair
    slope: float = 1.0
    offset: float = -1.5

    def ratios(self, h: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio, toxic to ordinary, of each word after the one before it."""
        at = find(self.words, h)
        before = np.concatenate([[len(self.words)], at[:-1]])
        pair = find(self.pairs, np.concatenate([[np.uint64(0)], pair_hash(h[:-1], h[1:])]))
        p = self.seen[:, pair] + self.weight[:, before] * self.backoff[:, at]
        return np.log(p[1]) - np.log(p[0])


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash in the sorted keys, or their number if absent."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def word_column(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORDS), lambda w: w != "")


def fit(labelled: DataFrame) -> Model:
    """Fit on rows ``(doc_id, text, toxic)``; the driver receives counts by word hash, never texts."""
    rows = labelled.where("toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("y"), word_column(F.col("text")).alias("w"),
        (F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0).alias("for_curve"))
    edge = F.array(F.xxhash64(F.lit("")))
    hashes = F.transform("w", lambda w: F.xxhash64(w))
    pairs = (rows.where("not for_curve").select("y", F.explode(F.arrays_zip(
        F.concat(edge, hashes).alias("a"), F.concat(hashes, edge).alias("b"))).alias("p"))
        .groupBy("p.a", "p.b", "y").count().persist())

    def columns(counts: DataFrame) -> list[np.ndarray]:
        return [c.to_numpy() for c in counts.toArrow().columns]

    right, right_y, right_n = columns(pairs.groupBy("b", "y").agg(F.count("*").alias("n")))
    left, left_y, left_total, left_small = columns(pairs.groupBy("a", "y").agg(
        F.sum("count").alias("total"), F.sum(F.least("count", F.lit(DISCOUNT))).alias("small")))
    often_a, often_b, often_y, often_n = columns(pairs.where(F.col("count") > DISCOUNT))
    pairs.unpersist()
    right, left, often_a, often_b = (h.view(np.uint64) for h in (right, left, often_a, often_b))
    words = np.unique(np.concatenate([right, left]))
    n = len(words)
    neighbours, totals, weight = np.zeros((2, n + 1)), np.zeros((2, n + 1)), np.ones((2, n + 1))
    neighbours[right_y, find(words, right)] = right_n
    shared = (neighbours.sum(0) + 0.5) / (neighbours.sum() + 0.5 * (n + 1))
    total = np.maximum(neighbours.sum(1, keepdims=True), 1)
    kept = np.maximum(neighbours - DISCOUNT, 0) / total
    backoff = kept + (1 - kept.sum(1, keepdims=True)) * shared
    at = find(words, left)
    totals[left_y, at] = left_total
    weight[left_y, at] = (left_small + DISCOUNT) / (left_total + DISCOUNT)
    hashes = pair_hash(often_a, often_b)
    keys = np.unique(hashes)
    seen = np.zeros((2, len(keys) + 1))
    seen[often_y, find(keys, hashes)] = (often_n - DISCOUNT) / (totals[often_y, find(words, often_a)] + DISCOUNT)
    model = Model(words, backoff, weight, keys, seen)
    curve = rows.where("for_curve").select("y", F.array_join("w", " ").alias("text"))
    fit_curve(model, *columns(scored(curve, model, "y", "int")))
    return model


def fit_curve(model: Model, labels: np.ndarray, passages: np.ndarray) -> None:
    """Logistic curve from passage scores to labels, with a small ridge; a single class leaves the curve as it is."""
    if len(set(labels)) < 2:
        return
    x, y, w = np.stack([passages, np.ones(len(passages))], 1), labels, np.array([1.0, 0.0])
    step = np.linalg.inv(x.T @ x / 4 + 0.01 * np.eye(2))  # bounds the curvature, so no step overshoots
    for _ in range(2000):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w + step @ (x.T @ (y - p) - 0.01 * w)
    model.slope, model.offset = float(w[0]), float(w[1])


def passage_score(ratios: np.ndarray) -> float:
    if not len(ratios):
        return 0.0
    span = min(SPAN, len(ratios))
    evident = np.where(ratios > EVIDENT, np.minimum(ratios, DECISIVE), 0.0)
    sums = np.concatenate([[0.0], np.cumsum(evident)])
    return float(min(4.0, (sums[span:] - sums[:-span]).max() / DECISIVE))


def scored(docs: DataFrame, model: Model, id_col: str = "doc_id", kind: str = "long") -> DataFrame:
    """``(id, passage)``: each text's greatest length-normalised log-likelihood difference over a span."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part, texts in slices(batch, "words"):
                hashes = [known.of(t.split()) for t in texts]
                ends = np.cumsum([len(h) for h in hashes])
                ratios = np.split(shared.value.ratios(np.concatenate(hashes)), ends[:-1]) if ends[-1] else hashes
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([passage_score(r) for r in ratios], pa.float64())], [id_col, "passage"])

    words = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), WORDS, " ").alias("words")
    return docs.select(F.col(id_col).cast(kind), words).mapInArrow(tasks, f"`{id_col}` {kind}, passage double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: higher means more likely toxic."""
    return scored(docs, model).select("doc_id", (1 / (1 + F.exp(-(model.slope * F.col("passage") + model.offset)))).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One row in five, by a checksum of the id, kept out of fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` labelled documents outside the held-out fifth."""
    some = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(some, "doc_id")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, by models fitted on the labelled rows outside the held-out fifth."""
    out = score(docs, fit(labelled_rows(docs, labels)))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
