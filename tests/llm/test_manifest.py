import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of the nodes and each one's siblings up to it, computed one level at a time."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            proofs[leaf].append((i - start, nodes[start:i] + nodes[i + 1:start + 8]))
            at[leaf] = i // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for lang, doc_id, leaf, received in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), r[1] is not None, r[1] or 0, *r[2:])):
        groups.setdefault(lang, []).append((doc_id, leaf, received))
    made = [tree([r[1] for r in g]) for g in groups.values()]
    root, above = tree([m[0] for m in made])
    for g, (subroot, proofs), rest in zip(groups.values(), made, above):
        for (doc_id, leaf, received), proof in zip(g, proofs):
            folded = received
            for at, others in proof + rest:
                folded = sha(*others[:at], folded, *others[at:])
            yield doc_id, leaf, subroot, root, sha(*[x for _, others in proof + rest for x in others]), folded, folded == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 4200, "de": 513, "": 512, None: 65, "fr": 8, "é": 1, "z": 2, "a": 3, "b": 1, "c": 20}])
def test_equals_trees_computed_level_by_level(spark, sizes):
    rows = [(lang, i * 7 % 5000, sha(str(lang), str(i)), sha(str(lang), str(i if i % 3 else -i))) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:2]
    rows += [(rows[0][0], None, sha("x"), sha("x"))]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, received string").withColumn("root", F.lit(0))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, manifest.prove(df).collect()), key=key) == sorted(expected(rows), key=key)


def test_leaf_marks_nulls_and_counts_bytes(spark):
    rows = [(12, None, "é:"), (None, "", "-")]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    got = [r[0] for r in df.select(manifest.leaf(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("2:12", "-", "3:é:"), sha("-", "0:", "1:-")]


def test_very_long_text(spark):
    df = spark.range(1).select(manifest.leaf(F.repeat(F.lit("ab"), 5_000_000)).alias("leaf"))
    assert df.first()[0] == sha("10000000:", "ab" * 5_000_000)


def test_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")).count() == 0
