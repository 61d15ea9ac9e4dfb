"""Column expressions built only from Spark's built-in functions."""

from marquee.functions.calendar import epoch_date, epoch_month, epoch_year, utc_date
from marquee.functions.genres import documented_genres, genre_pieces, genre_set
from marquee.functions.segments import age_band, ADULT_AGE
from marquee.functions.text import (
    format_record, parse_double, parse_int, parse_long, split_fields,
)

__all__ = [
    "ADULT_AGE", "age_band", "documented_genres", "epoch_date", "epoch_month", "epoch_year",
    "format_record", "genre_pieces", "genre_set", "parse_double", "parse_int", "parse_long",
    "split_fields", "utc_date",
]
