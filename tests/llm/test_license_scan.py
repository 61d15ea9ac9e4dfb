import re

from marquee.llm import license_scan

TEXTS = ["Released under the MIT License. mit-license!", None, "", "GNU General Public License; gnu general public",
         "cc by cc by cc", "permission is hereby granted free of any charge to any person obtaining a copy of this software",
         "émit license ümit license", "cc by cc by cc", "x"]


def test_places_equal_a_plain_scan(spark):
    df = spark.createDataFrame([(min(i, 7), t, "x") for i, t in enumerate(TEXTS)] + [(7, "cc by", "y"), (4, TEXTS[4], "z")],
                               "doc_id long, text string, label string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_scan.scan_licenses(df).collect())
    want = []
    for row in df.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        at = [(i, v) for k, v in license_scan.PHRASES.items() for i in range(len(w)) if w[i:i + len(k.split())] == k.split()]
        places = [i for i, _ in at]
        want.append((row.doc_id, len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({v for _, v in at}))))
    assert sorted(map(str, got)) == sorted(map(str, want))
    labels = {r.labels for r in license_scan.scan_licenses(df.where("doc_id = 5")).collect()}
    assert labels == {"mit-text"}
