"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by a pattern and each match is merged on its own.  A segment
tree over the match's byte positions holds the leftmost pair of least rank, so
a merge costs a logarithmic number of updates however long the match is.
Null texts encode as empty texts; other columns are left out of the result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN_PIECES = 1_000_000
NO_PAIR = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: repeatedly join the leftmost pair of least rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))          # end[i]: where the token starting at i ends
    before = list(range(-1, n - 1))      # start of the previous live token

    def pair_at(i: int) -> int:
        """Rank of the token at i joined with the next, with i in the low bits so that ties go left."""
        if end[i] >= n:
            return NO_PAIR
        rank = ranks.get(piece[i:end[end[i]]])
        return NO_PAIR if rank is None else rank * width + i

    tree = [NO_PAIR] * (2 * width)
    tree[width:width + n] = [pair_at(i) for i in range(n)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = i + width
        tree[node] = value
        while node > 1:
            node //= 2
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < NO_PAIR:
        i = tree[1] % width
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            before[end[i]] = i
        put(gone, NO_PAIR)
        put(i, pair_at(i))
        if before[i] >= 0:
            put(before[i], pair_at(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class PieceIds(dict):
    """Little-endian 32-bit ids of each match, remembered up to a bound on memory."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_KNOWN_PIECES:
            self.clear()
        ids = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for each row: ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    The rank file must be readable at ``ranks_path`` by the program that builds the plan; its
    table, fixed in size, goes to the tasks as a broadcast variable.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = PieceIds(ranks.value), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [b"".join(map(known.__getitem__, split.findall(t or ""))) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(tasks, f"`{id_col}` {kind}, ids binary")


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, ids, decoded)``: the bytes that each row's token ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: value for value, rank in ranks.value.items()}
        for batch in batches:
            out = [b"".join(map(token.__getitem__, np.frombuffer(v or b"", "<u4").tolist()))
                   for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(tasks, f"`{id_col}` {kind}, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the bytes decoded from them."""
    both = decode(encode(docs, ranks_path), ranks_path)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
