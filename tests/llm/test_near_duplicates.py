import random

from marquee.llm import near_duplicates


def test_classes_of_planted_copies(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows, want = [], {}
    for group in range(30):
        base = [word() for _ in range(rng.choice([60, 150, 400]))]
        for copy in range(rng.choice([1, 2, 4])):
            text = list(base)
            if copy > 1:
                text[rng.randrange(5, len(text) - 5)] = word()
            want[len(rows)] = group
            rows.append((len(rows), " ".join(text), group))
    n = len(rows)
    rows += [(n, None, 0), (n + 1, "", 0), (n + 2, "one two", 0), (n + 3, "one two", 0), (n + 3, "one two", 0), (None, "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    first = {}
    for i, group in want.items():
        first.setdefault(group, i)
        assert got[i] == first[group]
    assert [got[n + i] for i in range(4)] == [n, n + 1, n + 2, n + 2] and len(got) == n + 4


def test_variants_of_a_text_that_are_less_like_each_other(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, n = [word() for _ in range(300)], 1500
    rows = []
    for i in range(n):
        text = list(base)
        if i != n // 2:
            for at in rng.sample(range(5, 295), 6):
                text[at] = word()
        rows.append((i, " ".join(text)))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    grams = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    sets = [grams(t.split()) for _, t in rows]
    alike = [len(s & sets[n // 2]) >= 0.8 * len(s | sets[n // 2]) for s in sets]
    assert sum(alike) > 200 and {r.class_id for r in got if alike[r.doc_id]} == {min(r.class_id for r in got if alike[r.doc_id])}


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
