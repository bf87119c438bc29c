"""Event date ranges and calendar attributes.

Event dates arrive as one day (``28.04.2018``) or an abbreviated range whose left side borrows
the year, or the month and year, from the right side (``05.-06.09.2015``,
``28.02.-03.03.2019``). Each side is parsed strictly as ``dd.MM.yyyy``; a bad side becomes NULL
while the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_FORMAT = "dd.MM.yyyy"
STRICT_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
DAY_MONTH_PATTERN = r"^[0-9]{2}\.[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """Parse padded ``dd.MM.yyyy`` text into a date; anything else, or an unreal date, is NULL."""
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def _start_text(left: Column, right: Column) -> Column:
    """A full left side stands; ``dd.MM`` borrows the right's year; anything else borrows the
    right's month and year. A missing piece makes the text NULL."""
    return (
        F.when(left.rlike(STRICT_DATE_PATTERN), left)
        .when(left.rlike(DAY_MONTH_PATTERN),
              F.concat(left, F.lit("."), F.regexp_extract(right, r"([0-9]{4})$", 1)))
        .otherwise(F.concat(left, F.lit("."),
                            F.regexp_extract(right, r"([0-9]{2}\.[0-9]{4})$", 1)))
    )


def clamp_end(start: Column, end: Column) -> Column:
    """An end before the start moves to the start; a NULL side is left alone."""
    return F.when(end < start, start).otherwise(end)


def parse_event_dates(df: DataFrame, dates_col: str = "event_dates") -> DataFrame:
    """Add start_date and end_date derived from the abbreviated range text.

    Intermediate texts are computed once per row in their own columns, so no part of the
    parse is evaluated twice and the generated code stays small."""
    pieces = F.split(F.col(dates_col), "-")
    df = df.withColumns({
        "__dash": F.size(pieces) > 1,
        "__left": F.regexp_replace(F.get(pieces, 0), r"\.+$", ""),
        "__right": F.get(pieces, 1),
    })
    df = df.withColumn("__start_text", _start_text(F.col("__left"),
                                                   F.when(F.col("__dash"), F.col("__right"))))
    df = df.withColumn("start_date", strict_date(F.col("__start_text")))
    # A single day is its own end and isn't parsed again.
    df = df.withColumn("__end_raw", F.when(F.col("__dash"), strict_date(F.col("__right"))).otherwise(F.col("start_date")))
    df = df.withColumn("end_date", clamp_end(F.col("start_date"), F.col("__end_raw")))
    return df.drop("__dash", "__left", "__right", "__start_text", "__end_raw")


def calendar_attributes(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the calendar columns of one day: yyyyMMdd key, parts, English names, weekday
    (Sunday = 1), quarter and a Saturday/Sunday flag, in the calendar dimension's order."""
    d = F.col(date_col)
    return df.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def date_spine(bounds: DataFrame, lo_col: str = "lo", hi_col: str = "hi",
               chunk_days: int = 1024) -> DataFrame:
    """One ``full_date`` row per day from lo to hi inclusive, for every row of ``bounds``.

    The span is cut into chunks of ``chunk_days`` that are spread over tasks before each chunk
    is expanded, so a wide span is generated in parallel and never as one giant array; the
    bounds stay inside the plan rather than passing through the driver. A NULL bound or
    hi < lo gives no rows.
    """
    lo, hi = F.col(lo_col), F.col(hi_col)
    span = F.datediff(hi, lo)
    chunks = bounds.where(lo.isNotNull() & hi.isNotNull() & (hi >= lo)).select(
        lo.alias("_lo"), span.alias("_span"),
        F.explode(F.sequence(F.lit(0), F.floor(span / chunk_days).cast("int"))).alias("_chunk"),
    )
    chunks = chunks.repartition("_chunk")
    first = F.col("_chunk") * chunk_days
    last = F.least(first + (chunk_days - 1), F.col("_span"))
    days = chunks.select("_lo", F.explode(F.sequence(first, last)).alias("_offset"))
    return days.select(F.date_add(F.col("_lo"), F.col("_offset")).alias("full_date"))


def calendar(spark: SparkSession, lo: str, hi: str) -> DataFrame:
    """Calendar rows for an explicit range given as ``yyyy-MM-dd`` strings."""
    bounds = spark.range(1).select(F.to_date(F.lit(lo)).alias("lo"), F.to_date(F.lit(hi)).alias("hi"))
    return calendar_attributes(date_spine(bounds))
