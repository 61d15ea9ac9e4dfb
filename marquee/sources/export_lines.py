"""Scans of the `::`-delimited export files.

Export lines arrive either as text files or as the ``dat_lines`` table
(file_name, line_no, line).  A line belongs to the kind named by its file,
``ratings-*.dat``, ``users-*.dat`` or ``movies-*.dat``.  It is accepted when
it has exactly the layout's number of fields and its numeric fields parse;
otherwise it is rejected with the reason ``field_count`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.text import PARSERS, split_fields
from marquee.schemas import LINE_LAYOUTS

KINDS = ("ratings", "users", "movies")
_KIND_OF_FILE = r"(?:^|/)(ratings|users|movies)-[^/]*\.dat$"
_DROP_DATE = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def file_kind(col="file_name") -> Column:
    """``ratings``, ``users`` or ``movies`` from a file name; empty for other files."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _KIND_OF_FILE, 1)


def drop_date(col="file_name") -> Column:
    """The ``yyyy-mm-dd`` folder a drop file sits in, as text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _DROP_DATE, 1)


def read_export_files(spark: SparkSession, paths, kind: str | None = None) -> DataFrame:
    """Read export text files as (file_name, line) rows, one per line.

    With ``kind`` every line is of that kind, whatever its file is called.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
    return lines if kind is None else lines.withColumn("kind", F.lit(kind))


def line_kind(lines: DataFrame) -> Column:
    """The kind of each line: its ``kind`` column if there is one, else by its file name."""
    return F.col("kind") if "kind" in lines.columns else file_kind("file_name")


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """The lines of one file kind."""
    return lines.where(line_kind(lines) == kind)


def _columns_of(kind: str, schema: StructType | None) -> list[tuple[int, str, str | None]]:
    """Position, name and type (None: text as written) of the columns to read from one line layout."""
    layout = LINE_LAYOUTS[kind]
    if schema is None:
        return [(i, name, kind_type) for i, (name, kind_type) in enumerate(layout)]
    places = {name: i for i, (name, _) in enumerate(layout)}
    types = {field.name: field.dataType.simpleString() for field in schema}
    wrong = [f"{name} {t}" for name, t in types.items() if name not in places or t not in ("string", *PARSERS)]
    if wrong or not types:
        raise ValueError(f"a {kind} line cannot be read as {', '.join(wrong) or 'no columns'}")
    return [(places[name], name, None if t == "string" else t) for name, t in types.items()]


def _layout_values(kind: str, fields: Column, schema: StructType | None = None) -> tuple[list[Column], Column]:
    """The parsed columns of one line layout and the rejection reason (null when accepted)."""
    values = []
    numeric_ok = []
    for i, name, kind_type in _columns_of(kind, schema):
        raw = F.get(fields, i)
        if kind_type is None:
            values.append(raw.alias(name))
        else:
            parsed = PARSERS[kind_type](raw)
            values.append(parsed.alias(name))
            numeric_ok.append(parsed.isNotNull())
    all_ok = F.lit(True)
    for ok in numeric_ok:
        all_ok = all_ok & ok
    reason = (F.when(F.size(fields) != len(LINE_LAYOUTS[kind]), F.lit("field_count"))
              .when(~all_ok, F.lit("bad_number")))
    return values, reason


def scan_lines(lines: DataFrame, kind: str, keep=("file_name", "line_no"), on_error: str = "drop",
               schema: StructType | str | None = None) -> DataFrame:
    """Accepted lines of one kind as typed rows; repeated lines each kept.

    ``lines`` must hold ``file_name`` and ``line``; columns in ``keep`` that it
    has are carried in front of the parsed fields.  Each line is split and
    parsed once, into a zero- or one-element array that is then unpacked; a
    filter on the rejection reason would be pushed below the projection by
    the optimizer and repeat the split and every parse.  Lines with another
    number of fields are dropped; so are those with a bad number, unless
    ``on_error`` is ``"fail"``, which ends the job with the line.

    ``schema`` picks the columns to read and their types: ``string`` (text as
    written, so an id ``07`` is not ``7``), ``bigint``, ``int`` or ``double``.
    Fields it leaves out are not parsed, so they cannot make a line bad.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error is 'drop' or 'fail', not {on_error!r}")
    carried = [c for c in keep if c in lines.columns]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values, reason = _layout_values(kind, F.col("_fields"), schema)
    row = F.struct(*[F.col(c) for c in carried], *values)
    accepted = F.when(reason.isNull(), F.array(row))
    if on_error == "fail":
        bad = F.concat(F.lit(f"bad number in a line of {kind}: "), F.concat_ws("::", "_fields"))
        accepted = accepted.when(reason == "bad_number", F.raise_error(bad))
    accepted = accepted.otherwise(F.array())
    return (lines_of_kind(lines, kind).select(*carried, split_fields(F.col("line")).alias("_fields"))
            .select(F.inline(accepted)))


def scan_rating_lines(lines: DataFrame) -> DataFrame:
    return scan_lines(lines, "ratings")


def scan_user_lines(lines: DataFrame) -> DataFrame:
    return scan_lines(lines, "users")


def scan_movie_lines(lines: DataFrame) -> DataFrame:
    return scan_lines(lines, "movies")


def scan_ratings(spark: SparkSession, path, on_error: str = "drop", schema: StructType | str | None = None) -> DataFrame:
    """Rating rows from `::` text files (user_id, movie_id, rating, ts)."""
    return scan_lines(read_export_files(spark, path, "ratings"), "ratings", keep=(), on_error=on_error, schema=schema)


def scan_users(spark: SparkSession, path, on_error: str = "drop", schema: StructType | str | None = None) -> DataFrame:
    """Profile rows from `::` text files (user_id, gender, age, occupation_code, zip)."""
    return scan_lines(read_export_files(spark, path, "users"), "users", keep=(), on_error=on_error, schema=schema)


def scan_movies(spark: SparkSession, path, on_error: str = "drop", schema: StructType | str | None = None) -> DataFrame:
    """Catalog rows from `::` text files (movie_id, title, genres); titles may hold commas and single colons."""
    return scan_lines(read_export_files(spark, path, "movies"), "movies", keep=(), on_error=on_error, schema=schema)


def _reason_for_kind(kind: str, fields: Column) -> Column:
    layout = LINE_LAYOUTS[kind]
    ok = None
    for i, (_, kind_type) in enumerate(layout):
        if kind_type is not None:
            parsed = PARSERS[kind_type](F.get(fields, i)).isNotNull()
            ok = parsed if ok is None else ok & parsed
    return (F.when(F.size(fields) != len(layout), F.lit("field_count"))
            .when(~ok, F.lit("bad_number")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines of the three kinds with ``kind`` and ``reason`` (null when accepted), in one scan."""
    kind = line_kind(lines)
    fields = split_fields(F.col("line"))
    reason = None
    for k in KINDS:
        r = _reason_for_kind(k, F.col("_fields"))
        reason = F.when(F.col("kind") == k, r) if reason is None else reason.when(F.col("kind") == k, r)
    return (lines.withColumn("kind", kind).where(F.col("kind") != "")
            .withColumn("_fields", fields)
            .withColumn("reason", reason).drop("_fields"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line of the three kinds that its scan rejects, with kind and reason.

    Each line of a known kind is either accepted by its scan or listed here
    once.  The reason is computed once per line and the rejected lines are
    unpacked from a zero- or one-element array, so no filter on the reason
    is pushed below it to repeat the parsing.
    """
    row = F.struct("file_name", "line_no", "line", "kind", "reason")
    rejected = F.when(F.col("reason").isNotNull(), F.array(row)).otherwise(F.array())
    return classify_lines(lines).select(F.inline(rejected))


def line_counts_per_file(lines: DataFrame) -> DataFrame:
    """Lines of every export file of a known kind: all, accepted, and rejected by reason."""
    reason = F.col("reason")
    return (classify_lines(lines)
            .groupBy("file_name", "kind")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(reason.isNull()).alias("n_accepted"),
                 F.count_if(reason == "field_count").alias("n_field_count"),
                 F.count_if(reason == "bad_number").alias("n_bad_number")))
