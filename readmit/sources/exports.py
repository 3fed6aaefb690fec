"""Pipe-delimited text exports of the hospital tables.

An export has a header line; a field may be quoted, with quotes inside it
doubled, and then holds pipes and line breaks as they are.  The text ``null``
is a missing value.  An empty field is missing too, except in the columns where
an empty text means something of its own.  A line that lacks fields, has too
many, or holds text that its column's type can't take is returned whole in the
column ``unreadable`` instead of being guessed at.

A file whose values hold line breaks can't be split, so each is read by one
task; export big tables as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit.functions.times import parse_record_time
from readmit.sources.tables import SCHEMAS

#: Columns in which an empty field is an empty text, not a missing value.
EMPTY_TEXT_COLUMNS = ("language", "marital_status")


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(kind, T.StringType):
        empty = F.lit("") if name in EMPTY_TEXT_COLUMNS else F.lit(None)
        return F.when(text.isNull(), empty).when(text != "null", text)
    return text.try_cast(kind)


def scan_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an export of ``table`` with its declared types, plus ``unreadable``: null, or the text of a line that doesn't fit."""
    fields = SCHEMAS[table].fields
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields] + [T.StructField("unreadable", T.StringType())])
    # The reader gives null for an empty field only; the text null is told apart afterwards.
    lines = (
        spark.read.schema(texts).option("header", True).option("sep", "|").option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "unreadable").csv(path)
    )
    # Times are parsed once, by one expression for all of them: written out for each
    # column, the code generated for a row is too long for the JVM to compile.
    times = [f.name for f in fields if isinstance(f.dataType, T.TimestampNTZType)]
    if times:
        lines = lines.withColumn("times", F.transform(F.array(*times), parse_record_time))
    values = {f.name: F.col("times")[times.index(f.name)] if f.name in times else _typed(f.name, f.dataType) for f in fields}
    misfit = F.lit(False)
    for f in fields:
        if not isinstance(f.dataType, T.StringType):
            given = F.col(f.name).isNotNull() & (F.col(f.name) != "null")
            misfit = misfit | (given & values[f.name].isNull())
    rebuilt = F.concat_ws("|", *(F.coalesce(F.col(f.name), F.lit("")) for f in fields))
    unreadable = F.coalesce("unreadable", F.when(misfit, rebuilt))
    return lines.select(*(value.alias(name) for name, value in values.items()), unreadable.alias("unreadable"))
