"""What belongs together: correlated housing figures, travelling parties."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators import cut_lineage, shared_key_groups
from verdant.tables import read_table

HOUSING_FIGURES = [
    "CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX", "PTRATIO", "LSTAT", "Price",
]


def pairwise_ranks(cells: DataFrame, n_columns: int) -> DataFrame:
    """Rank of every distinct value of a column, once for each other column.

    ``cells`` has a row per table row and column: the column's number ``c``,
    its ``value`` and ``known``, which says for every column whether the row has
    it. ``ranks[j]`` ranks ``value`` among the rows that know column ``j``; equal
    values share the mean of their ranks.

    Values are counted first. Running totals are taken within ranges of values
    and then shifted by the totals of the ranges before, so that no task sorts
    a whole column.
    """
    spark = cells.sparkSession
    names = [f"n{j}" for j in range(n_columns)]
    counts = cells.groupBy("c", "value").agg(
        *[F.sum(F.col("known")[j].cast("long")).alias(n) for j, n in enumerate(names)]
    )
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(
        counts.repartitionByRange(n_ranges, "c", "value").withColumn("part", F.spark_partition_id())
    )
    before = Window.partitionBy("c").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("c", "part").agg(*[F.sum(n).alias(n) for n in names])
    # One row per column and range.
    offsets = totals.select(
        "c", "part", F.array(*[F.coalesce(F.sum(n).over(before), F.lit(0)) for n in names]).alias("offset")
    )
    upto = Window.partitionBy("c", "part").orderBy("value")
    running = ranges.select("c", "part", "value", *names, *[F.sum(n).over(upto).alias(f"upto_{n}") for n in names])
    ranks = [F.col("offset")[j] + F.col(f"upto_{n}") - (F.col(n) - 1) / 2 for j, n in enumerate(names)]
    return running.join(F.broadcast(offsets), ["c", "part"]).select("c", "value", F.array(*ranks).alias("ranks"))


def correlations(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Linear and rank correlation of every pair of ``columns``.

    A pair uses the rows that know both values. Both coefficients are null if
    either column has fewer than two distinct values there.
    """
    spark = df.sparkSession
    values = df.select(F.col(key).alias("row"), F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))
    cells = values.select(
        "row", F.transform("v", lambda x: x.isNotNull()).alias("known"), F.posexplode("v").alias("c", "value")
    ).where(F.col("value").isNotNull())
    ranked = (
        cells.join(pairwise_ranks(cells, len(columns)), ["c", "value"])
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("c", F.struct("value", "ranks")))).alias("of"))
    )
    numbers = list(combinations(range(len(columns)), 2))
    pairs = spark.createDataFrame([(a, b, columns[a], columns[b]) for a, b in numbers], "a int, b int, column_a string, column_b string")
    each = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in numbers])
    one, two = F.col("of")[F.col("a")], F.col("of")[F.col("b")]
    both = (
        ranked.select("of", F.inline(each))
        .select("a", "b", one.alias("x"), two.alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("a", "b", F.col("x.value").alias("x"), F.col("y.value").alias("y"),
                F.col("x.ranks")[F.col("b")].alias("rank_x"), F.col("y.ranks")[F.col("a")].alias("rank_y"))
    )
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def within_one(x):
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)))

    found = both.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        within_one(F.corr("x", "y")).alias("pearson"),
        within_one(F.corr("rank_x", "rank_y")).alias("spearman"),
    )
    return pairs.join(found, ["a", "b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).cast("long").alias("n_tracts"), "pearson", "spearman"
    )


def housing_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which housing figures rise and fall together, and which with the price."""
    return correlations(read_table(spark, data_dir, "housing_tracts"), "tract_id", HOUSING_FIGURES)


def _correlations_sql() -> str:
    def rank(c: str) -> str:
        return f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2"

    return "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_tracts,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM (SELECT {a} AS x, {b} AS y, {rank(a)} AS rx, {rank(b)} AS ry
      FROM housing_tracts WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
        for a, b in combinations(HOUSING_FIGURES, 2)
    )


HOUSING_CORRELATIONS_SQL = _correlations_sql()


def travel_party_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party of every passenger, its size and its survivors.

    A shared ticket or cabin links passengers, directly or through others.
    Blank tickets and cabins link nobody.
    """
    passengers = read_table(spark, data_dir, "passengers").select("passenger_id", "ticket", "cabin", "survived")
    ticket = F.array(F.struct(F.lit("ticket").alias("kind"), F.col("ticket").alias("code")))
    cabins = F.transform(
        F.coalesce(F.split("cabin", " +"), F.array().cast("array<string>")),
        lambda c: F.struct(F.lit("cabin").alias("kind"), c.alias("code")),
    )
    shared = passengers.select(F.col("passenger_id").alias("id"), F.explode(F.concat(ticket, cabins)).alias("key"))
    groups = shared_key_groups(shared.where(F.trim("key.code") != ""))
    party = F.coalesce("group_id", "passenger_id").alias("party_id")
    members = passengers.join(groups.withColumnRenamed("id", "passenger_id"), "passenger_id", "left").select(
        "passenger_id", party, "survived"
    )
    parties = members.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("party_size"), F.count_if(F.col("survived") == 1).alias("n_survived")
    )
    return members.join(parties, "party_id").select("passenger_id", "party_id", "party_size", "n_survived")
