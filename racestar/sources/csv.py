"""Headed CSV files: read with a declared schema or with inference, and write losslessly.

Empty strings and NULL stay distinct (an empty quoted field is an empty string, an empty
unquoted field is NULL) and white space is kept on both sides of every value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that marks a NULL field while reading. The parser hands an unquoted empty field over
# as this marker (turned into NULL) and a quoted empty field as '' (kept as an empty string);
# with the default marker '' both would become NULL. It must never occur as a real value.
NULL_MARKER = "\u0000"


def is_csv(path: str) -> bool:
    """Whether a path names a CSV file, or a folder of them, by its ending."""
    return path.rstrip("/").lower().endswith(".csv")


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some value in the files at ``path`` holds a line feed, so that a line has a quote that it
    doesn't close, or a carriage return."""
    lines = spark.read.text(path, lineSep="\n")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike(r"\r.")).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, infer_schema: bool = False,
             rename: Mapping[str, str] | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read CSV files at ``path``.

    With ``schema`` the columns are bound to it; the header, when present, must carry the
    schema's names (a reordered or renamed header fails instead of silently shifting values).
    Without a schema, ``infer_schema`` chooses between inferred types and all strings.
    Values may hold line breaks. A file that has such values is parsed by one task; the others are
    split over many. ``multi_line`` says which it is, where that is known; otherwise a pass over the
    lines finds out.
    ``rename`` maps header names to output names (e.g. to snake_case).
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    reader = (spark.read.option("header", str(header).lower())
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("multiLine", str(multi_line).lower())
              .option("nullValue", NULL_MARKER).option("emptyValue", "")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false" if header else "true")
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    df = reader.csv(path)
    if rename:
        df = df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV that :func:`read_csv` reads back value for value."""
    (df.write.mode(mode).option("header", str(header).lower())
     .option("quote", '"').option("escape", '"').option("quoteAll", "false")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
