"""Watch and mend delivered data: drift, unit errors, column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators import broadcast_join, clean_label
from verdant.schemas import BY_NAME, MEASURES
from verdant.session import fresh_dir
from verdant.sources import write_format
from verdant.tables import read_table


def value_counts(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """How often each non-null value of ``columns`` occurs per ``keys``.

    One row per key, ``feature`` and ``value``, with ``n``: all columns are
    counted in one pass, and tasks add up their own rows before the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return (
        df.select(*keys, F.inline(cells))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def measure_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's distribution of a measure from all earlier ones.

    The distance is the greatest difference between the two cumulative shares
    (Kolmogorov-Smirnov), computed from counts per value, so it is exact. What
    is sorted is one row per distinct value and month, not the measurements.
    """
    month = F.trunc("received_at", "month").alias("month_start")
    samples = read_table(spark, data_dir, "flower_samples").select(month, *MEASURES)
    # One value per calendar month.
    months = sorted(r[0] for r in samples.select("month_start").distinct().collect())
    counts = (
        value_counts(samples, ["month_start"], MEASURES)
        .groupBy("feature", "value")
        .agg(F.collect_list(F.struct("month_start", "n")).alias("months"))
    )

    def total(at: Column) -> Column:
        return F.aggregate(F.filter("months", lambda m: at(m)), F.lit(0).cast("long"), lambda n, m: n + m["n"])

    later = F.array(*[F.lit(m) for m in months[1:]]).cast("array<date>")
    of_month = (
        counts.withColumn("month_start", F.explode(later))
        .withColumn("here", total(lambda m: m["month_start"] == F.col("month_start")))
        .withColumn("earlier", total(lambda m: m["month_start"] < F.col("month_start")))
    )
    every = Window.partitionBy("month_start", "feature")
    upto = every.orderBy("value")
    shares = of_month.select(
        "month_start",
        "feature",
        F.sum("earlier").over(every).alias("n_before"),
        F.sum("here").over(every).alias("n_month"),
        F.sum("earlier").over(upto).alias("before_upto"),
        F.sum("here").over(upto).alias("month_upto"),
    )
    apart = F.abs(
        F.try_divide("month_upto", "n_month") - F.try_divide("before_upto", "n_before")
    )
    drift = shares.groupBy("month_start", "feature").agg(
        F.first("n_before").alias("n_before"), F.first("n_month").alias("n_month"), F.max(apart).alias("distance")
    )
    # A feature without any value still has its rows.
    rows = spark.createDataFrame(
        [(m, f) for m in months[1:] for f in MEASURES], "month_start date, feature string"
    )
    none = F.lit(0).cast("long")
    return rows.join(drift, ["month_start", "feature"], "left").select(
        "month_start",
        "feature",
        F.coalesce("n_before", none).alias("n_before"),
        F.coalesce("n_month", none).alias("n_month"),
        "distance",
    )


MEASURE_DRIFT_SQL = f"""
WITH v AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS m, feature, value
  FROM (SELECT received_at, unnest([{", ".join(f"'{c}'" for c in MEASURES)}]) AS feature,
               unnest([{", ".join(MEASURES)}]) AS value FROM flower_samples)
),
months AS (SELECT DISTINCT m FROM v),
later AS (SELECT m AS month_start FROM months WHERE m > (SELECT min(m) FROM months)),
grid AS (
  SELECT month_start, g.feature, g.value,
         count(v.value) FILTER (v.m = month_start AND v.value <= g.value) AS here,
         count(v.value) FILTER (v.m < month_start AND v.value <= g.value) AS earlier
  FROM later, (SELECT DISTINCT feature, value FROM v WHERE value IS NOT NULL) g
  JOIN v ON v.feature = g.feature AND v.value IS NOT NULL
  GROUP BY ALL
),
sizes AS (
  SELECT month_start, feature, count(value) FILTER (m < month_start) AS n_before,
         count(value) FILTER (m = month_start) AS n_month
  FROM later, v GROUP BY ALL
)
SELECT s.month_start, s.feature, n_before, n_month,
       CASE WHEN n_before > 0 AND n_month > 0 THEN max(abs(here / n_month - earlier / n_before)) END AS distance
FROM sizes s LEFT JOIN grid g ON g.month_start = s.month_start AND g.feature = s.feature
GROUP BY s.month_start, s.feature, n_before, n_month
"""


def exact_medians(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Lower median of each column per ``key``: of N values, the one at rank
    ceil(N / 2). One row per key.

    Values are counted first, so the ranking sorts distinct values only.
    """
    group = Window.partitionBy(key, "feature")
    ranked = value_counts(df, [key], columns).select(
        key,
        "feature",
        "value",
        F.sum("n").over(group.orderBy("value")).alias("upto"),
        F.sum("n").over(group).alias("total"),
    )
    reached = ranked.where(2 * F.col("upto") >= F.col("total"))
    return reached.groupBy(key).agg(
        *[F.min(F.when(F.col("feature") == c, F.col("value"))).alias(f"median_{c}") for c in columns]
    )


def repair_unit_errors(samples: DataFrame, measures: list[str]) -> DataFrame:
    """``samples`` with measures typed in millimetres brought back to
    centimetres, and their names in ``repaired``.

    A value is ten times too large if a tenth of it is nearer, in ratio, to the
    median of its species. Case and outer white space of species don't matter.
    Rows without a species stay as they are.
    """
    kind = samples.withColumn("_kind", clean_label("species"))
    medians = exact_medians(kind.where(F.col("_kind").isNotNull()), "_kind", measures)
    joined = broadcast_join(kind, medians, "_kind", how="left")
    wrong = {
        c: F.coalesce(
            (F.col(f"median_{c}") > 0)
            & (F.col(c) > 0)
            & (F.col(c) * F.col(c) > 10 * F.col(f"median_{c}") * F.col(f"median_{c}")),
            F.lit(False),
        )
        for c in measures
    }
    names = F.array_compact(F.array(*[F.when(w, F.lit(c)) for c, w in wrong.items()]))
    mended = joined.withColumn("repaired", names).withColumns(
        {c: F.when(w, F.col(c) / 10).otherwise(F.col(c)) for c, w in wrong.items()}
    )
    return mended.select(*samples.columns, "repaired")


def repair_counts(repaired: DataFrame, measures: list[str]) -> DataFrame:
    """Number of repairs per measure, those without any included."""
    return repaired.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.array_contains("repaired", c).cast("long").alias("n"))
                    for c in measures
                ]
            )
        )
    ).groupBy("feature").agg(F.sum("n").alias("n_repaired"))


def unit_error_repair_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the repaired measurements at ``path``, replacing it, and return
    their measures. Repairs per measure are stored beside them, in a folder of
    the same name ending in ``-counts``."""
    target = path or fresh_dir(spark, "repaired-measurements")
    samples = read_table(spark, data_dir, "flower_samples")
    write_format(repair_unit_errors(samples, MEASURES), "parquet", target)
    repaired = spark.read.parquet(target)
    write_format(repair_counts(repaired, MEASURES), "parquet", f"{target}-counts")
    return repaired.select("sample_id", "received_at", "species", *MEASURES, "repaired")


def _unit_errors_sql() -> str:
    medians = ", ".join(f"quantile_disc({m}, 0.5) AS m_{m}" for m in MEASURES)
    wrong = {m: f"coalesce(m_{m} > 0 AND {m} > 0 AND {m} * {m} > 10 * m_{m} * m_{m}, FALSE)" for m in MEASURES}
    return f"""
WITH kinds AS (SELECT *, lower(trim(species, ' ' || chr(9))) AS kind FROM flower_samples),
medians AS (SELECT kind, {medians} FROM kinds WHERE kind IS NOT NULL GROUP BY kind)
SELECT sample_id, received_at, species,
       {", ".join(f"CASE WHEN {w} THEN {m} / 10 ELSE {m} END AS {m}" for m, w in wrong.items())},
       list_filter([{", ".join(f"CASE WHEN {w} THEN '{m}' END" for m, w in wrong.items())}],
                   lambda m: m IS NOT NULL) AS repaired
FROM kinds LEFT JOIN medians USING (kind)
"""


UNIT_ERRORS_SQL = _unit_errors_sql()


def profile_column(df: DataFrame, table_name: str, field: T.StructField) -> DataFrame:
    """Nulls, distinct values, range, mean and text lengths of one column.

    Equal values are counted first, and the profile is read off the distinct
    ones. The result has one row, for an empty table too.
    """
    is_text, is_number = (isinstance(field.dataType, t) for t in (T.StringType, T.NumericType))
    is_time = isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))
    counts = df.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None)
    number = (F.col("value") if is_number else none).cast("double")
    time = (F.col("value") if is_time else none).cast("timestamp_ntz")
    length = (F.length("value") if is_text else none).cast("int")
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.try_divide(F.sum(number * F.col("n")), F.sum(F.when(number.isNotNull(), F.col("n")))).alias("mean_value"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """``profile_column`` of every column, one row each.

    Each column is read and counted by itself in its own type, so a task holds
    the distinct values of one column and not those of the whole table.
    """
    return reduce(DataFrame.unionByName, [profile_column(df, table_name, f) for f in df.schema])


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the six measurement and lesson tables."""
    profiles = [profile_columns(read_table(spark, data_dir, name), name) for name in BY_NAME]
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql() -> str:
    parts = []
    for table, schema in BY_NAME.items():
        for field in schema:
            c, kind = f'"{field.name}"', field.dataType
            fields = {
                "DOUBLE": ["min", "max", "avg"] if isinstance(kind, T.NumericType) else [],
                "INT": ["min", "max"] if isinstance(kind, T.StringType) else [],
                "TIMESTAMP": ["min", "max"] if isinstance(kind, T.TimestampNTZType) else [],
            }
            values = [
                f"CAST({f}({f'length({c})' if t == 'INT' else c}) AS {t})" if f in fields[t] else f"CAST(NULL AS {t})"
                for t, names in (("DOUBLE", ["min", "max", "avg"]), ("INT", ["min", "max"]), ("TIMESTAMP", ["min", "max"]))
                for f in names
            ]
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct, {values[0]} AS min_value, "
                f"{values[1]} AS max_value, {values[2]} AS mean_value, {values[3]} AS min_length, "
                f"{values[4]} AS max_length, {values[5]} AS min_time, {values[6]} AS max_time FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILES_SQL = _profile_sql()
