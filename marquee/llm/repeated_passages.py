"""Removal of passages that repeat word for word, found by recompression.

Each recompression round names runs of one symbol and then pairs of symbols,
by content hashes, so that equal substrings get equal interior symbols in every
document without any exchange of names.  Symbols begin at the same words wherever a
passage stands, but for a few at its ends.  Of the words where a window's inner symbols begin, the one with
the least hash of its surroundings anchors the window.  Neighbouring windows with
one anchor are compared as a whole first: if the words under them all occur again, so does each window.
Only where an anchor has different surroundings are single windows compared, one set for each
surroundings, together with windows whose ends repeat words so that their symbols could depend on what lies
outside.  All comparisons are by 128-bit hashes of the words, over all documents.

Only documents that need single windows, or lose words, are shuffled with their
texts; a bit table of fixed size tells most others apart where they lie.

Words are separated by ASCII white space.  Null texts have no words.  Rows may share an
id, or have none; each is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import WordHashes, slices
from marquee.llm.near_duplicates import MIX, mixed
from marquee.session import free_shuffles, shared_dir

WINDOW, ROUNDS = 35, 2
# Words at a window's ends where symbols may depend on the words outside, and how far repeats at an end can carry that further in.
EDGE, UNSURE = 6, 8
BITS = 1 << 26


def recompress(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and lengths of the symbols after the rounds."""
    name, start = words, np.arange(len(words))
    for _ in range(ROUNDS):
        first = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        run = np.diff(np.append(first, len(name)))
        name, start = np.where(run > 1, mixed(name[first], 21) + run.astype(np.uint64) * MIX[1], name[first]), start[first]
        right = (mixed(name, 22) & np.uint64(1)).astype(bool)
        joined = np.append(~right[:-1] & right[1:], False)
        paired = mixed(name, 23) + np.append(name[1:], np.uint64(0)) * MIX[2]
        keep = ~np.append(False, joined[:-1])
        name, start = np.where(joined, paired, name)[keep], start[keep]
    return name, start, np.diff(np.append(start, len(words)))


def span_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n if len(out) else 0):
        out = out * MIX[0] + words[i:i + len(out)]
    return mixed(out, 24)


def repeats_at_ends(words: np.ndarray) -> np.ndarray:
    """Which windows have two equal words or word pairs in a row near an end."""
    one = np.append(words[1:] == words[:-1], False)
    two = (words[:-3] == words[2:-1]) & (words[1:-2] == words[3:])
    i = np.arange(len(words) - WINDOW + 1)
    out = np.zeros(len(i), bool)
    for found, length in ((one, 2), (two, 4)):
        seen = np.concatenate([[0], np.cumsum(found)])
        inside = UNSURE - length + 1
        out |= (seen[i + inside] > seen[i]) | (seen[i + WINDOW - length + 1] > seen[i + WINDOW - UNSURE])
    return out


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's anchor key and place, and whether the window lacks a safe anchor; all follow from the window's words alone."""
    start = recompress(words)[1]
    start = start[(start >= EDGE) & (start < len(words) - EDGE)]
    none = np.iinfo(np.uint64).max
    value = np.full(len(words), none)
    value[start] = np.minimum(mixed(span_hashes(words, 2 * EDGE + 1)[start - EDGE], 25), none - np.uint64(1))
    windows = len(words) - WINDOW + 1
    at = np.arange(windows) + EDGE + sliding_window_view(value, WINDOW - 2 * EDGE)[EDGE:EDGE + windows].argmin(1)
    return value[at], at, (value[at] == none) | repeats_at_ends(words)


def digests(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window that starts in ``at``."""
    windows = sliding_window_view(words, WINDOW)[at] if len(at) else np.zeros((0, WINDOW), np.uint64)
    return tuple(mixed((mixed(windows, 26 + i) * MULTIPLIERS[i]).sum(1, dtype=np.uint64), 28 + i).view(np.int64) for i in range(2))


MULTIPLIERS = mixed(np.arange(2 * WINDOW, dtype=np.uint64).reshape(2, WINDOW), 24) | np.uint64(1)


def spans(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words in each range, equal for equal words at any place."""
    powers, back = (np.cumprod(np.full(len(words) + 1, m, np.uint64)) for m in (MIX[0], np.uint64(pow(int(MIX[0]), -1, 1 << 64))))
    sums = np.append(np.uint64(0), np.cumsum(mixed(words, 30) * powers[:-1]))
    return mixed((sums[end] - sums[first]) * back[first] + (end - first).astype(np.uint64), 31)


def kept_words(words: list[bytes], firsts: list[int], lasts: list[int]) -> list[bytes]:
    """The words outside all windows that start from one of ``firsts`` to its ``lasts``."""
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, firsts, 1)
    np.add.at(step, np.asarray(lasts, np.int64) + WINDOW, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(step)[:-1] == 0)]


def told_apart(docs: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may be among the ``chosen`` (all that are, and few others), and the rest.

    A table of at most ``BITS`` bits, in 64-bit words, is broadcast for that.  When it fills up, more rows count as maybe chosen.
    """
    place = F.pmod(F.xxhash64("id", "same"), F.lit(BITS))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int")
    bits = chosen.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = docs.withColumn("word", word).join(F.broadcast(bits), "word", "left")
    maybe = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return tuple(marked.where(side).select(*docs.columns) for side in (maybe, ~maybe))


def windows_of(found: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """Columns of places and digests for the ``(words, places)`` of each row."""
    hashes = [digests(words, at) for words, at in found]
    return [pa.array([at.astype(np.int32) for _, at in found], pa.list_(pa.int32())),
            *[pa.array([h[i] for h in hashes], pa.list_(pa.int64())) for i in range(2)]]


GROUPS = {"keys": pa.int64(), "spans": pa.int64(), "firsts": pa.int32(), "lasts": pa.int32()}


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's groups of windows with one anchor, and its windows without a safe anchor."""
    known, nothing = WordHashes(), np.zeros(0, np.int64)
    for batch in batches:
        for part, texts in slices(batch, "text"):
            groups, unsafe = {name: [] for name in GROUPS}, []
            for text in texts:
                words = known.of(text.split())
                if len(words) < WINDOW:
                    made, single = (nothing,) * 4, nothing
                else:
                    key, at, unsure = anchors(words)
                    safe, single = np.flatnonzero(~unsure), np.flatnonzero(unsure)
                    new = np.flatnonzero(np.append(True, at[safe][1:] != at[safe][:-1])[:len(safe)])
                    first, last = safe[new], safe[np.append(new[1:], len(safe))[:len(new)] - 1]
                    made = key[first].view(np.int64), spans(words, first, last + WINDOW).view(np.int64), first, last
                unsafe.append((words, single))
                for column, values in zip(groups.values(), made):
                    column.append(values)
            lists = [pa.array([v.astype(kind.to_pandas_dtype()) for v in groups[name]], pa.list_(kind)) for name, kind in GROUPS.items()]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("same"), *windows_of(unsafe), *lists],
                                             ["id", "same", "places", "one", "two", *GROUPS])


def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows with a safe anchor in the groups that start at ``firsts`` and end at ``lasts``."""
    known = WordHashes()
    for batch in batches:
        for part, texts in slices(batch, "text"):
            found = []
            for text, firsts, lasts in zip(texts, part.column("firsts"), part.column("lasts")):
                words = known.of(text.split())
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, firsts.values.to_numpy(), 1)
                np.add.at(inside, lasts.values.to_numpy() + 1, -1)
                unsure = anchors(words)[2]
                found.append((words, np.flatnonzero((np.cumsum(inside)[:len(unsure)] > 0) & ~unsure)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("same"), *windows_of(found)], ["id", "same", "places", "one", "two"])


def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the windows from ``firsts`` to ``lasts``."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            split, ranges = [text.split() for text in texts], zip(part.column("firsts").to_pylist(), part.column("lasts").to_pylist())
            kept = [kept_words(words, firsts, lasts) if firsts else words for words, (firsts, lasts) in zip(split, ranges)]
            total, rest = np.array([len(w) for w in split]), np.array([len(w) for w in kept])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(total - rest, pa.int64()),
                 pa.array([b" ".join(w) for w in kept], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``; the text is the kept words joined by single spaces."""
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"), F.xxhash64("text").alias("same"))
    row, windows = ["id", "same"], "id long, same long, places array<int>, one array<long>, two array<long>"
    ranges = [F.collect_list(c).alias(f"{c}s") for c in ("first", "last")]
    found = docs.select(*row, "text").mapInArrow(
        find_anchors, windows + ", keys array<long>, spans array<long>, firsts array<int>, lasts array<int>").checkpoint()
    groups = found.select(*row, F.inline(F.arrays_zip(*GROUPS))).toDF(*row, "key", "span", "first", "last")

    alike = groups.groupBy("key", "span").agg(F.count("*").alias("n"), F.min(F.struct(*row, "first", "last")).alias("example")).checkpoint()
    free_shuffles(docs.sparkSession)
    again = alike.where("n > 1").select("key", "span")
    whole = groups.join(again, ["key", "span"]).select(*row, "first", "last")
    differing = alike.groupBy("key").count().where("count > 1").select("key")
    asked = alike.join(differing, "key").select("example.*").groupBy(*row).agg(*ranges).checkpoint()
    free_shuffles(docs.sparkSession)
    holding, _ = told_apart(docs, asked)
    anchored = holding.dropDuplicates(row).join(asked, row).select(*row, "text", "firsts", "lasts").mapInArrow(find_windows, windows).checkpoint()
    free_shuffles(docs.sparkSession)

    each = anchored.union(found.select(*anchored.columns)).select(*row, F.inline(F.arrays_zip("places", "one", "two")))
    met = each.groupBy("one", "two").count().where("count > 1").select("one", "two")
    single = each.join(met, ["one", "two"]).select(*row, F.col("places").alias("first"), F.col("places").alias("last"))
    removed = whole.union(single).groupBy(*row).agg(*ranges).checkpoint()
    free_shuffles(docs.sparkSession)
    touched, others = told_apart(docs, removed)
    none = F.lit(None).cast("array<int>")
    both = touched.join(removed, row, "left").select("doc_id", "text", "firsts", "lasts").union(others.select("doc_id", "text", none, none))
    return both.mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words, and a digest of the kept text."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
