"""Mixing documents to target weights by iterative proportional fitting, with DataFrame functions only.

Tokens are counted per (source, language, topic).  The counts are raked to a
target for each value of each of the three, one dimension after another, never
above the tokens there are, and each document is then kept with probability
wanted / available of its cell, by a hash of its id.

Targets flatten the shares of the data: a value with share ``s`` is given ``s ** flatten``,
scaled to ``budget`` of all tokens.  A null source or language is a value of its own.
The topic is the form of the text.  Empty and null texts count one token, so
they are mixed like others.  All columns are kept; repeated rows share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

CELL = ["mix_source", "mix_lang", "mix_topic"]
# So many cells are raked in one task and go to every task whole; more are shuffled.
MAX_BROADCAST_CELLS = 100_000


def topic(text: Column) -> Column:
    """Form of a text: table, marked-up or plain, from its share of separators and symbols."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda signs: (F.length(text) - F.length(F.translate(text, signs, ""))) / size
    return (F.when(share("|\t") > 0.02, "table").when(share("#$%&*<>{}=") > 0.02, "markup").otherwise("prose"))


def with_cells(docs: DataFrame) -> DataFrame:
    """Each document whole, as ``row``, beside its cell and tokens, so that no column of its own can clash."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1
    value = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))  # a null differs from an empty string
    return docs.select(F.struct("*").alias("row"), value("source").alias("mix_source"), value("lang").alias("mix_lang"),
                       topic(text).alias("mix_topic"), tokens.cast("double").alias("mix_tokens"))


def rake(docs: DataFrame, budget: float = 0.9, flatten: float = 0.9, rounds: int = 10) -> DataFrame:
    """Per cell its tokens and the calibrated share of them to keep."""
    shared_dir(docs.sparkSession)
    cells = with_cells(docs).groupBy(*CELL).agg(F.sum("mix_tokens").alias("tokens")).checkpoint()
    small = cells.count() <= MAX_BROADCAST_CELLS
    if small:  # windows over one partition need no shuffle
        cells = cells.coalesce(1)
    for name in CELL:
        cells = cells.withColumn(f"want_{name}", F.sum("tokens").over(Window.partitionBy(name)))
    # A value's flattened share, spread over its cells by their tokens, adds up to the sum over values.
    flat = [F.sum(F.col("tokens") * F.pow(f"want_{name}", F.lit(flatten - 1))) for name in CELL]
    total, *sums = cells.agg(F.sum("tokens"), *flat).first()
    for name, of_all in zip(CELL, sums):
        cells = cells.withColumn(f"want_{name}", F.pow(f"want_{name}", F.lit(flatten)) * (budget * (total or 0) / (of_all or 1)))
    cells = cells.withColumn("keep", F.col("tokens") * budget)
    for _ in range(rounds):
        for name in CELL:
            now = F.sum("keep").over(Window.partitionBy(name))
            cells = cells.withColumn("keep", F.least("tokens", F.col("keep") * F.col(f"want_{name}") / now))
        cells = cells.checkpoint()
        if small:
            cells = cells.coalesce(1)
    return cells.select(*CELL, "tokens", (F.col("keep") / F.col("tokens")).alias("mix_share"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents sampled to the raked weights, with their own columns."""
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    shares = rake(docs).drop("tokens").checkpoint()
    if shares.count() <= MAX_BROADCAST_CELLS:
        shares = F.broadcast(shares)
    return with_cells(docs).join(shares, CELL).where(draw < F.col("mix_share")).select("row.*")
