import collections
import random
import re

from marquee.llm import repeated_passages as passages


def test_equals_a_plain_count_of_windows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.choice([1, 2])
    passage = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 80)]
    texts = [None, "", "x " * 90, "x " * 34, "a b " * 60, "a b c a b d " * 20, "  a\x1cb", "y x " + "x " * 40 + "z"]
    for _ in range(150):
        parts = [[word() for _ in range(rng.randrange(60))], rng.choice(passage), [word() for _ in range(rng.randrange(60))]]
        texts.append(" ".join(sum(parts[:rng.choice([1, 3])], [])))
    # Windows that end in two runs of equal words, followed by one or the other of these words.
    for _ in range(40):
        runs = " ".join([word() + word() for _ in range(27)] + ["-"] * 4 + ["|"] * 4)
        texts += [f"{runs} -", f"{runs} |", f"| {runs} x", " ".join(f"{runs} |".split()[::-1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, keys int")
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in passages.remove_repeats(df).collect()}
    assert len(rows) == len(texts)
    for i, w in enumerate(words):
        gone = {j + k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert rows[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_rows_that_share_an_id_or_have_none(spark):
    long = " ".join(map(str, range(100)))
    rows = [(1, long), (1, "a b"), (1, f"x {long}"), (None, f"{long} y"), (None, "c"), (-1, "c"), (2, " ".join(map(str, range(200, 300))))]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 100, 100, ""), (1, 2, 0, "a b"), (1, 101, 100, "x"), (None, 101, 100, "y"), (None, 1, 0, "c"), (-1, 1, 0, "c"), (2, 100, 0, rows[-1][1])]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_very_long_text(spark):
    words = [str(i % 90_000) for i in range(400_000)]
    row = passages.remove_repeats(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row.n_words, row.n_removed, row.text) == (400_000, 400_000, "")


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
