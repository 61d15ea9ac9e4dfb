"""Short codes for vectors: each of 16 parts is replaced by the number of its nearest codebook entry.

Components become integers (256ths, rounded down), so that every sum and
distance is exact and results do not depend on how rows are spread over tasks.  Tasks
cut their rows into blocks and keep, for each part, a metric tree over the
block.  Each round of fitting searches the trees with all
entries at once; only sums and counts per entry leave a task.

Vectors that are null or hold null or non-finite components take no part, nor do
those of another length than most (of equally frequent lengths: the shorter).  Lengths that 16 does not divide make
the first parts one longer.  Components beyond 65,536 either way count as that, which keeps distances within 64 bits.
Rows with equal ids count as separate vectors.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.metric_tree import FIELDS, build, nearest, within
from marquee.session import shared_dir

PARTS, ENTRIES, ROUNDS, BLOCK = 16, 64, 2, 4096
SCALE, LIMIT = 256, 2 ** 24


def to_integers(vectors: DataFrame) -> DataFrame:
    """``(id, label, v)`` of the usable vectors with integer components."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))))
    rows = vectors.where(usable).select(F.col("vec_id").alias("id"), "label", whole.alias("v"))
    length = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (length["size"] if length else 0))


def ranges(length: int) -> list[slice]:
    """The consecutive parts of a vector."""
    ends = np.cumsum([length // PARTS + (i < length % PARTS) for i in range(PARTS)])
    return [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]


def in_blocks(batches):
    """Arrow batches of vectors as rows of one block each, with a tree for every part."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            n = rows.num_rows
            x = rows.column("v").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            trees = [build(x[:, part]) for part in ranges(x.shape[1])]
            block = {c: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows.column(c)) for c in ("id", "label")}
            block |= {"v": pa.array([x.ravel()]), "balls": pa.array([[len(t["starts"]) for t in trees]], pa.list_(pa.int32()))}
            block |= {f: pa.array([np.concatenate([np.ravel(t[f]) for t in trees]).astype(kind)]) for f, kind in FIELDS.items()}
            yield pa.RecordBatch.from_pydict(block)


def opened(batches):
    """Each block as Arrow lists of ids and labels, its vectors, and each part's range and tree."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].values for c in batch.schema.names}
            n = len(row["id"])
            x = row["v"].to_numpy().reshape(n, -1)
            parts, balls = ranges(x.shape[1]), row["balls"].to_numpy()
            trees = [{} for _ in parts]
            for f in FIELDS:
                width = [part.stop - part.start if f == "sums" else 1 for part in parts]
                sizes = [n] * PARTS if f == "order" else balls * width
                for tree, piece, w in zip(trees, np.split(row[f].to_numpy(), np.cumsum(sizes)[:-1]), width):
                    tree[f] = piece.reshape(-1, w) if f == "sums" else piece
            yield row["id"], row["label"], x, list(zip(parts, trees))


def totals(codebook: np.ndarray):
    """Function for tasks that sums and counts, over all their blocks, the vectors' parts nearest to each entry."""
    def run(batches):
        sums, counts = np.zeros_like(codebook), np.zeros((PARTS, len(codebook)), np.int64)
        for _, _, x, parts in opened(batches):
            for i, (part, tree) in enumerate(parts):
                points = x[tree["order"], part]
                (balls, owners), (places, others) = nearest(tree, points, codebook[:, part])
                np.add.at(sums[:, part], owners, tree["sums"][balls])
                np.add.at(sums[:, part], others, points[places])
                np.add.at(counts[i], owners, (tree["ends"] - tree["starts"])[balls])
                np.add.at(counts[i], others, 1)
        of = np.concatenate([np.full(p.stop - p.start, i) for i, p in enumerate(ranges(codebook.shape[1]))])
        entry, place = (a.ravel() for a in np.indices(codebook.shape))
        yield pa.RecordBatch.from_pydict({"entry": entry, "place": place, "total": sums.ravel(), "n": counts[of[place], entry]})
    return run


def coded(codebook: np.ndarray):
    """Function for tasks that yields each vector's code and its squared distance to what the code stands for."""
    def run(batches):
        for ids, labels, x, parts in opened(batches):
            codes, errors = np.empty((len(x), PARTS), np.uint8), np.zeros(len(x), np.int64)
            for i, (part, tree) in enumerate(parts):
                points = x[tree["order"], part]
                (balls, owners), (places, others) = nearest(tree, points, codebook[:, part])
                inside, which = within(tree["starts"][balls], tree["ends"][balls])
                entry = np.empty(len(x), np.int64)
                entry[inside], entry[places] = owners[which], others
                codes[tree["order"], i] = entry
                errors[tree["order"]] += ((points - codebook[entry, part]) ** 2).sum(1)
            text = [row.tobytes().hex() for row in codes]
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "label": labels, "code": text, "error": errors})
    return run


def fit(blocks: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook after one round: each entry moves to the mean of its parts, rounded down; unused ones stay."""
    kinds = "entry bigint, place bigint, total bigint, n bigint"
    found = blocks.mapInArrow(totals(codebook), kinds).groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = codebook.copy()
    for entry, place, total, n in found.where("n > 0").collect():
        moved[entry, place] = total // n
    return moved


def encode(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every usable row of ``vectors(vec_id, embedding, label)``.

    The codebooks start as the parts of the 64 vectors with the smallest ids
    (null ids last); the driver holds only these.
    """
    shared_dir(vectors.sparkSession)
    rows = to_integers(vectors)
    first = [r.v for r in rows.orderBy(F.asc_nulls_last("id"), "v").limit(ENTRIES).collect()]
    codebook = np.array(first, np.int64).reshape(len(first), len(first[0]) if first else 0)
    kinds = {"order": "int", "starts": "int", "ends": "int", "left": "int", "right": "int", "radius": "double", "sums": "bigint"}
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    schema = f"id array<{id_type}>, label array<{label_type}>, v array<bigint>, balls array<int>, " + ", ".join(f"{f} array<{k}>" for f, k in kinds.items())
    blocks = rows.mapInArrow(in_blocks, schema).checkpoint()
    for _ in range(ROUNDS if len(codebook) else 0):
        codebook = fit(blocks, codebook)
    components = [str(x) for part in ranges(codebook.shape[1]) for entry in codebook[:, part].tolist() for x in entry]
    out = blocks.mapInArrow(coded(codebook), f"vec_id {id_type}, label {label_type}, code string, error bigint").checkpoint()
    by_label = out.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (out.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error")
            .withColumn("codebooks_sha256", F.lit(hashlib.sha256(",".join(components).encode()).hexdigest())))
