"""Genre lists: pipe-separated names as stored in the catalog."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import split_fields
from marquee.schemas import GENRES


def genre_pieces(col="genres") -> Column:
    """The pieces of a genre list exactly as written.

    Trailing empty pieces are dropped; inner empty pieces, case, spaces and
    repeats are kept.  Null, empty or ``|``-only lists give an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(split_fields(c, "|"), F.array().cast("array<string>"))


def genre_set(col="genres") -> Column:
    """Distinct trimmed, non-empty genre names of a list, case kept."""
    trimmed = F.transform(genre_pieces(col), lambda g: F.trim(g))
    return F.array_distinct(F.filter(trimmed, lambda g: g != ""))


def documented_genres(col="genres") -> Column:
    """The documented genres of a list, spelled as documented, each once; case and outer spaces do not matter."""
    spelled = F.create_map(*[F.lit(x) for name in GENRES for x in (name.lower(), name)])
    return F.array_distinct(F.array_compact(F.transform(genre_pieces(col), lambda g: spelled[F.lower(F.trim(g))])))
