"""Names as people mean them: equal whatever the case, spacing or encoding of accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def name_key(name: str | None) -> str | None:
    """Text equal for names that differ only in case, white space or how accented letters are composed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def name_key_of(col: str | Column) -> Column:
    """:func:`name_key` of a column; Spark has no function that composes or decomposes accented letters."""
    return _name_keys(col)
