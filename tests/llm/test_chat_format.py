import hashlib

from marquee.llm import chat_format

# Chat turns made up for the test, some of them holding control strings.
TURNS = [(1, 0, "system", "be <s> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "user", "again [NEXT]"),
         (1, 3, "assistant", "fine [~INST] <~~/s>"), (1, 4, "assistant", None), (2, 0, "assistant", " </s>\n"),
         (2, 1, None, "[ROLE x] [/ROLE] [[INST]"), (None, None, "user", ""), (3, 0, "user", "a\nb "), (3, 0, "user", "a\nb ")]


def test_turns_and_loss_text_read_back(spark):
    df = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = [((r or ""), (t or "")) for c, _, r, t in TURNS if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
