"""Near-duplicate groups by improved consistent weighted sampling over TF-IDF shingles.

Texts are sets of five-word shingles weighted by count times inverse document
frequency.  The frequency of a shingle is estimated from its words, counted in
a hashed table of fixed size over all documents, and scaled to 0.5..1, so that a
large group of copies cannot argue its own shingles away.  Shingles are dealt
to bins by hash; a consistent weighted sample is drawn in every bin and empty
bins borrow from others, which gives a signature in one pass over the text.
Texts that agree on a band of bins are compared by exact weighted Jaccard
similarity of the whole texts: in small bands all pairs, in large ones first
each text with two representatives and a neighbour in signature order.  What
these links leave apart in a large band is then compared pair by pair in blocks
of bounded size, so that no link depends on the order of ids.

Equal texts form one class without comparison.  Null and empty texts have no
shingles: each such row is its own class, as is a row with a null id, which is
left out.  Shorter texts than five words are one shingle.  Repeated rows count
once; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import WordHashes, slices
from marquee.llm.groups import connected, to_roots
from marquee.session import free_shuffles, shared_dir

SHINGLE, LEAST, BINS, ROWS = 5, 0.8, 42, 3
# Of texts as alike as LEAST, all but a few in a million agree on two fifths of their bins.
AGREE = 0.4 * BINS
# Bands of up to FEW texts give all pairs as rows; larger ones are cut into blocks of about BLOCK texts and BLOCK * CHARS characters.
FEW, BLOCK, CHARS = 16, 1000, 10_000
WORD_BINS = 1 << 14
MIX = [np.uint64(v) for v in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """Independent 64-bit hashes of hashes."""
    with np.errstate(over="ignore"):
        x = x + MIX[0] * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * MIX[1]
        x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray, seed: int) -> np.ndarray:
    return ((mixed(x, seed) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Scaled inverse document frequency of each of the ``WORD_BINS`` hashed words, over all documents."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, n = WordHashes(), np.zeros(WORD_BINS, np.int64), 0
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for text in texts:
                    bins = known.of(text.lower().split()) % np.uint64(WORD_BINS)
                    total += np.bincount(bins.astype(np.int64), minlength=WORD_BINS) > 0
                n += len(texts)
        at = np.append(np.flatnonzero(total), WORD_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(np.append(total, n)[at], pa.int64())], ["bin", "n"])

    counts = docs.select("text").mapInArrow(tasks, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(WORD_BINS + 1)
    seen[counts["bin"]] = counts["n"]
    n = seen[-1] + 1
    return 0.5 + 0.5 * np.log(n / (seen[:-1] + 1)).clip(0) / np.log(n + 1)


def shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text with their weights."""
    k = min(SHINGLE, len(words))
    if not k:
        return words, np.zeros(0)
    m = len(words) - k + 1
    idf = weights[(words % np.uint64(WORD_BINS)).astype(np.int64)]
    h, w = np.zeros(m, np.uint64), np.zeros(m)
    for i in range(k):
        h = h * MIX[0] + words[i:i + m]
        w += idf[i:i + m]
    h, first, count = np.unique(h, return_index=True, return_counts=True)
    return h, w[first] / k * count


def signature(h: np.ndarray, w: np.ndarray) -> np.ndarray:
    """One consistent weighted sample for each bin."""
    r = -np.log(uniform(h, 1) * uniform(h, 2))
    c = -np.log(uniform(h, 3) * uniform(h, 4))
    beta = uniform(h, 5)
    level = np.floor(np.log(w) / r + beta)
    key = np.log(c) - r * (level - beta) - r
    sample = mixed(h ^ level.astype(np.int64).astype(np.uint64), 6).view(np.int64)
    bins = (mixed(h, 7) % np.uint64(BINS)).astype(np.int64)
    order = np.lexsort((key, bins))
    full, first = np.unique(bins[order], return_index=True)
    out, filled = np.zeros(BINS, np.int64), np.zeros(BINS, bool)
    out[full], filled[full] = sample[order[first]], True
    own, empty, attempt = out.copy(), np.flatnonzero(~filled), 0
    while len(empty):
        source = (mixed(empty.astype(np.uint64), 8 + attempt) % np.uint64(BINS)).astype(np.int64)
        ready = filled[source]
        out[empty[ready]] = own[source[ready]]
        empty, attempt = empty[~ready], attempt + 1
    return out


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, text_key, signature)``; the signature of a text without words is null."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part, texts in slices(batch, "text"):
                made = []
                for text in texts:
                    h, w = shingles(known.of(text.lower().split()), weights)
                    made.append(signature(h, w) if len(h) else None)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(made, pa.list_(pa.int64()))],
                                                 ["doc_id", "text_key", "signature"])

    key = F.sha2(F.coalesce("text", F.lit("")), 256).substr(1, 32).alias("text_key")
    return docs.select("doc_id", key, "text").mapInArrow(tasks, "doc_id long, text_key string, signature array<long>")


def verified(pairs: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs ``(a, b)`` whose texts have a weighted or plain Jaccard similarity of at least ``LEAST``."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part, texts in slices(batch, "ta"):
                keep = []
                for one, other in zip(texts, part.column("tb").cast(pa.binary()).to_pylist()):
                    (h, v), (g, w) = (shingles(known.of(t.lower().split()), weights) for t in (one, other))
                    _, i, j = np.intersect1d(h, g, assume_unique=True, return_indices=True)
                    both = np.minimum(v[i], w[j]).sum()
                    keep.append(bool(both >= LEAST * (v.sum() + w.sum() - both) or len(i) >= LEAST * (len(h) + len(g) - len(i))))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("ta"))
    other = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "ta", "tb").mapInArrow(tasks, "a long, b long")


def likely(asked: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Which pairs agree on enough bins to be near duplicates."""
    s, t = np.stack(asked["signature"]), np.stack(rows["signature"])
    agree = np.zeros((len(s), len(t)), np.uint8)
    for i in range(BINS):
        agree += s[:, i, None] == t[:, i]
    return agree >= AGREE


def dealt(members: DataFrame) -> DataFrame:
    """``members(band, first, group, size)`` in cells ``(band, v, q)`` where all pairs of a band from two groups meet.

    Texts outside the largest group of their band ask (``asks``) all texts of the
    band, so a band with few of them is copied few times however large it is.
    """
    per_group = members.groupBy("band", "group").agg(F.sum("size").alias("size"))
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    bands = (per_group.groupBy("band").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most"))
             .where("all > most").select("band", "main", blocks(F.col("all")).alias("nv"), blocks(F.col("all") - F.col("most")).alias("nq")))
    own = lambda n: F.pmod(F.xxhash64("first"), F.col(n)).cast("int")
    cell = lambda v, q, asks: F.struct(v.alias("v"), q.alias("q"), F.lit(asks).alias("asks"))
    held = F.transform(F.sequence(F.lit(0), F.col("nq") - 1), lambda q: cell(own("nv"), q, False))
    asking = F.transform(F.sequence(F.lit(0), F.col("nv") - 1), lambda v: cell(v, own("nq"), True))
    cells = F.when(F.col("group") == F.col("main"), held).otherwise(F.concat(held, asking))
    return members.join(bands, "band").select(*members.columns, F.explode(cells).alias("cell")).select(*members.columns, "cell.*")


def missing_links(members: DataFrame, copies: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links ``(a, b)`` that join the groups of ``members(band, first, group)`` wherever two texts of a band are near duplicates."""
    def promising(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = rows[rows.asks], rows[~rows.asks]
        if not len(asked) or not len(held):
            return rows[["band", "first"]][:0]
        pairs = likely(asked, held) & (asked.group.to_numpy()[:, None] != held.group.to_numpy())
        return pd.concat([asked[pairs.any(1)], held[pairs.any(0)]])[["band", "first"]]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held, out = rows[rows.asks], rows[~rows.asks], []
        if len(asked) and len(held):
            known, pairs = WordHashes(), likely(asked, held)
            mine, theirs = asked.group.to_numpy().copy(), held.group.to_numpy().copy()
            made = [shingles(known.of(t.lower().split()), weights) for t in held.text]
            starts = np.cumsum([0] + [len(h) for h, _ in made[:-1]])
            every, at = np.unique(np.concatenate([h for h, _ in made]), return_inverse=True)
            weight, sums, counts = np.concatenate([w for _, w in made]), np.array([w.sum() for _, w in made]), np.array([len(h) for h, _ in made])
            for i, (a, text) in enumerate(zip(asked["first"], asked.text)):
                if not (pairs[i] & (theirs != mine[i])).any():
                    continue
                h, w = shingles(known.of(text.lower().split()), weights)
                own = np.zeros(len(every))
                _, x, y = np.intersect1d(every, h, assume_unique=True, return_indices=True)
                own[x] = w[y]
                both = np.add.reduceat(np.minimum(own[at], weight), starts)
                shared = np.add.reduceat((own[at] > 0).astype(np.int64), starts)
                near = pairs[i] & ((both >= LEAST * (w.sum() + sums - both)) | (shared >= LEAST * (len(h) + counts - shared)))
                for j in np.flatnonzero(near):
                    if (old := theirs[j]) != mine[i]:
                        out.append((a, held["first"].iat[j]))
                        new = mine[i]
                        mine[mine == old], theirs[theirs == old] = new, new
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    signed = members.withColumn("size", F.lit(1.0)).join(copies.select("first", "signature"), "first")
    found = dealt(signed).groupBy("band", "v", "q").applyInPandas(promising, "band long, first long").distinct()
    texts = docs.select(F.col("doc_id").alias("first"), F.col("text").cast("binary").alias("text"))
    open_ = signed.join(found, ["band", "first"], "left_semi").join(texts, "first").withColumn("size", 1 + F.length("text") / CHARS).checkpoint()
    return dealt(open_).groupBy("band", "v", "q").applyInPandas(linked, "a long, b long")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(first, group)`` after ``links(a, b)`` between their members; only the groups linked are looked at again."""
    if links.isEmpty():
        return groups
    ends = links.join(groups.toDF("a", "ga"), "a").join(groups.toDF("b", "gb"), "b").select(F.col("ga").alias("a"), F.col("gb").alias("b"))
    least = connected(ends).toDF("group", "least")
    return groups.join(least, "group", "left").select("first", F.coalesce("least", "group").alias("group")).checkpoint()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for each distinct id; the class is named by its smallest id."""
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    weights = word_weights(docs)
    made = signatures(docs, weights).checkpoint()
    copies = made.where("signature is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("first"), F.min_by("signature", "doc_id").alias("signature")).checkpoint()
    free_shuffles(docs.sparkSession)
    bands = copies.select("first", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BINS // ROWS - 1)),
        lambda i: F.xxhash64(i, F.slice("signature", i * ROWS + 1, ROWS)))).alias("band"))
    ends = bands.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("n")).where("low < high")
    met = bands.join(ends, "band").checkpoint()
    few = met.where(F.col("n") <= FEW).groupBy("band").agg(F.sort_array(F.collect_set("first")).alias("ids"))
    pair = lambda x, y: F.struct(x.alias("a"), y.alias("b"))
    small = few.select(F.inline(F.flatten(F.transform("ids", lambda x, i: F.transform(F.slice("ids", i + 2, FEW), lambda y: pair(x, y))))))
    large = met.where(F.col("n") > FEW)
    order = Window.partitionBy("band", F.pmod("first", F.lit(64))).orderBy("signature", "first")
    near = (large.join(copies.select("first", "signature"), "first").withColumn("previous", F.lag("first").over(order))
            .select("first", F.explode(F.array("low", "high", "previous")).alias("other")))
    pairs = (near.where("other is not null and first <> other")
             .select(F.least("first", "other").alias("a"), F.greatest("first", "other").alias("b")).union(small).distinct())
    one, other = copies.select(F.col("first").alias("a"), F.col("signature").alias("sa")), copies.select(F.col("first").alias("b"), F.col("signature").alias("sb"))
    agree = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    pairs = pairs.join(one, "a").join(other, "b").withColumn("agree", agree).where(F.col("agree") >= AGREE).select("a", "b", "agree").checkpoint()
    free_shuffles(docs.sparkSession)
    best = pairs.groupBy("b").agg(F.max_by("a", "agree").alias("a")).select("a", "b")
    # Each text has at most one best link, to a smaller id, so following these links gives the first groups.
    roots = to_roots(verified(best, docs, weights).select(F.col("b").alias("node"), F.col("a").alias("low")).checkpoint())
    groups = (copies.select("first").join(roots.toDF("first", "group"), "first", "left")
              .select("first", F.coalesce("group", "first").alias("group")).checkpoint())
    free_shuffles(docs.sparkSession)
    left, right = groups.toDF("a", "ga"), groups.toDF("b", "gb")
    apart = pairs.join(left, "a").join(right, "b").where("ga <> gb").select("a", "b").join(best, ["a", "b"], "left_anti")
    groups = joined(groups, verified(apart, docs, weights).checkpoint())
    free_shuffles(docs.sparkSession)
    if not large.isEmpty():
        members = large.select("band", "first").join(groups, "first").select("band", "first", "group").checkpoint()
        groups = joined(groups, missing_links(members, copies, docs, weights).checkpoint())
        free_shuffles(docs.sparkSession)
    classes = copies.select("text_key", "first").join(groups, "first").select("text_key", F.col("group").alias("class_id"))
    return (made.select("doc_id", F.when(F.col("signature").isNotNull(), F.col("text_key")).alias("text_key"))
            .join(classes, "text_key", "left").groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near duplicates; rows with a null id stay."""
    gone = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
