"""Sorted delimited text that gives back every value as it was.

Plain CSV confuses null with empty text and breaks lines inside quotes, so that a file can't be read in
parts. Here every row is one line: characters with a meaning of their own are written as a backslash
and a letter, a null is ``\\N``, and empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each character with the letter written for it; the backslash is first, as it stands before all others.
ESCAPES = {"\\": "b", "\n": "n", "\r": "r", '"': "q", ",": "c", "\0": "0"}
_OPTIONS = {
    "header": True, "nullValue": r"\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
    "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def escaped(text: Column) -> Column:
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return text


def unescaped(text: Column) -> Column:
    for char, letter in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit("\\" + letter), F.lit(char))
    return text


def _texts(schema: T.StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, T.StringType)]


def write_sorted_text(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` to the new folder ``path``, ascending by ``order`` over all its files, each with a header line.

    Columns are numbers, booleans, dates, timestamps or text.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumns({name: escaped(F.col(name)) for name in _texts(df.schema)}).write.options(**_OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_sorted_text`` wrote, under its declared schema; a row that doesn't fit is an error."""
    rows = spark.read.options(**_OPTIONS, mode="FAILFAST").schema(schema).csv(path)
    return rows.withColumns({name: unescaped(F.col(name)) for name in _texts(schema)})
