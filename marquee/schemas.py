"""Declared schemas of the warehouse tables and export line layouts."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_code", T.IntegerType()),
    T.StructField("zip", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

OCCUPATIONS = T.StructType([
    T.StructField("occupation_code", T.IntegerType()),
    T.StructField("occupation", T.StringType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

DAT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "ratings": RATINGS,
    "users": USERS,
    "movies": MOVIES,
    "occupations": OCCUPATIONS,
    "rating_events": RATING_EVENTS,
    "dat_lines": DAT_LINES,
}

# Field layouts of the three `::`-delimited export files, in line order.
# Each entry is (column name, type the text is parsed to, or None to keep the text).
RATING_LINE = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("ts", "bigint")]
USER_LINE = [("user_id", "bigint"), ("gender", None), ("age", "int"),
             ("occupation_code", "int"), ("zip", None)]
MOVIE_LINE = [("movie_id", "bigint"), ("title", None), ("genres", None)]

LINE_LAYOUTS = {"ratings": RATING_LINE, "users": USER_LINE, "movies": MOVIE_LINE}

# The documented genres of the catalog, as spelled there.
GENRES = ["Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy", "Film-Noir",
          "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western"]
