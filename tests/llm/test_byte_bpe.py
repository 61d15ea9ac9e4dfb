import os

import tiktoken

from marquee.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = ["", None, "Hello  world's\n\n 123 été", "a" * 5000, "日本語  x", " ", "naïve"] * 2
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS),
                            special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        want = own.encode_ordinary(text)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert bytes(row.decoded).decode() == text


def test_empty_table(spark):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
