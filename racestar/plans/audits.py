"""Data-quality audits. Each returns a small DataFrame of findings instead of printing, so a
scheduler can store it or fail on it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racestar.operators.joins import orphan_rows
from racestar.plans.silver import keep_condition
from racestar.functions.measures import parse_measures

NULL_DATE_THRESHOLD_PCT = 0.1


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def _side_by_side(counts: dict[str, DataFrame]) -> DataFrame:
    """One row holding each named single-row count as a column (tagged union, one aggregate)."""
    tagged = None
    for name, df in counts.items():
        one = df.select(F.lit(name).alias("__name"), F.col(df.columns[0]).cast("bigint").alias("__n"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[F.max(F.when(F.col("__name") == n, F.col("__n"))).alias(n) for n in counts])


def audit_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per named (left, right) pair: both row counts and whether they match."""
    frames = []
    for check, (left, right) in pairs.items():
        both = _side_by_side({"left_rows": _count(left, "n"), "right_rows": _count(right, "n")})
        frames.append(both.select(F.lit(check).alias("check"), "left_rows", "right_rows",
                                  (F.col("left_rows") == F.col("right_rows")).alias("matches")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_columns(spark: SparkSession, table: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per column name expected or present: 'present', 'missing' or 'extra', and the filled
    (non-NULL) rows of present and extra columns, counted in one scan."""
    present = list(table.columns)
    filled = table.agg(*[F.count(F.col(f"`{c}`")).alias(f"__f{i}") for i, c in enumerate(present)])
    stacked = filled.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}").alias("filled_rows"))
        for i, c in enumerate(present)
    ])).alias("t")).select("t.*") if present else None
    exp = spark.createDataFrame([(c,) for c in expected], "column_name string").withColumn("__exp", F.lit(True))
    if stacked is None:
        stacked = spark.createDataFrame([], "column_name string, filled_rows bigint")
    both = exp.join(stacked.withColumn("__pres", F.lit(True)), "column_name", "full")
    status = (F.when(F.col("__exp") & F.col("__pres"), "present")
              .when(F.col("__exp"), "missing").otherwise("extra"))
    return both.select("column_name", status.alias("status"), F.col("filled_rows").cast("bigint"))


def audit_validity(raw: DataFrame) -> DataFrame:
    """Rows per value of the unit-pair flag (true, false or NULL)."""
    return (parse_measures(raw).groupBy("is_valid").agg(F.count(F.lit(1)).alias("num_rows"))
            .orderBy(F.asc_nulls_first("is_valid")))


def audit_attrition(spark: SparkSession, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows surviving each cleaning stage: all, valid units, plausible age, silver; with the
    rows each stage loses and its share of the first stage. One scan of the raw rows."""
    parsed = parse_measures(raw)
    valid = F.col("is_valid") == F.lit(True)
    raw_counts = parsed.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_units"),
        F.count_if(F.coalesce(keep_condition(), F.lit(False))).alias("valid_age"),
    )
    stages = ["bronze", "valid_units", "valid_age"]
    rows = raw_counts.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"), F.col(stage).alias("num_rows"))
        for order, stage in enumerate(stages, 1)])).alias("t")).select("t.*")
    rows = rows.unionByName(_count(silver, "num_rows").select(
        F.lit("silver").alias("stage"), F.lit(4).alias("stage_order"), "num_rows"))
    in_order = Window.orderBy("stage_order")  # four rows
    total = F.first("num_rows").over(in_order)
    return rows.select(
        "stage", "stage_order", "num_rows",
        (F.lag("num_rows").over(in_order) - F.col("num_rows")).alias("lost"),
        F.when(total > 0, F.col("num_rows") * F.lit(100.0) / total).alias("pct_of_bronze"),
    )


def audit_null_pattern(silver: DataFrame) -> DataFrame:
    """For each event type family, the rows of that type against the rows with the other
    measure NULL, and the rows that fill the wrong measure (totals can cancel; this cannot)."""
    is_distance = F.col("event_type") == "distance"
    is_other = F.col("event_type").isin("time", "multi_day")
    agg = silver.agg(
        F.count_if(is_distance).alias("d_exp"),
        F.count_if(F.col("performance_distance").isNull()).alias("d_null"),
        F.count_if(is_distance & F.col("performance_distance").isNotNull()).alias("d_bad"),
        F.count_if(is_other).alias("t_exp"),
        F.count_if(F.col("performance_seconds").isNull()).alias("t_null"),
        F.count_if(is_other & F.col("performance_seconds").isNotNull()).alias("t_bad"),
    )
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("distance").alias("check"), F.col("d_exp").alias("expected_rows"),
                 F.col("d_null").alias("null_rows"), F.col("d_bad").alias("violations")),
        F.struct(F.lit("time_multi_day").alias("check"), F.col("t_exp").alias("expected_rows"),
                 F.col("t_null").alias("null_rows"), F.col("t_bad").alias("violations")),
    )).alias("t")).select("t.*")
    return rows.select("check", "expected_rows", "null_rows",
                       (F.col("expected_rows") == F.col("null_rows")).alias("matches"), "violations")


def audit_lookup_coverage(silver: DataFrame) -> DataFrame:
    """Codes of rows that found no country name, with their row counts, most first."""
    return (silver.where(F.col("country_name").isNull())
            .groupBy("athlete_country").agg(F.count(F.lit(1)).alias("num_rows"))
            .orderBy(F.desc("num_rows"), F.asc_nulls_first("athlete_country")))


def audit_null_dates(silver: DataFrame, threshold_pct: float = NULL_DATE_THRESHOLD_PCT) -> DataFrame:
    """Share of rows without a start or an end date, and whether both stay under the threshold."""
    agg = silver.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("start_date").isNull()).alias("null_start"),
                     F.count_if(F.col("end_date").isNull()).alias("null_end"))
    def pct(c):
        return F.when(F.col("total_rows") > 0, F.col(c) * F.lit(100.0) / F.col("total_rows"))

    out = agg.select("total_rows", "null_start", "null_end",
                     pct("null_start").alias("pct_null_start"), pct("null_end").alias("pct_null_end"))
    return out.withColumn("within_threshold",
                          (F.col("pct_null_start") < threshold_pct) & (F.col("pct_null_end") < threshold_pct))


def audit_primary_keys(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (table, key column): rows, distinct keys (NULL counted once) and whether they match."""
    frames = []
    for name, key, df in tables:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_key.agg(F.sum("__n").alias("total_rows"), F.count(F.lit(1)).alias("unique_keys"))
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                              F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                              F.col("unique_keys").cast("bigint")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("matches", F.col("total_rows") == F.col("unique_keys"))


def audit_foreign_keys(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Per fact key: fact rows whose value matches no dimension key. Each check is
    (fact key, dimension, dimension key, NULL counts as orphan)."""
    frames = []
    for fact_key, dim, dim_key, null_orphan in checks:
        orphans = orphan_rows(fact.select(fact_key), dim, fact_key, dim_key, null_orphan)
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                      .select(F.lit(fact_key).alias("key_name"), "orphan_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
