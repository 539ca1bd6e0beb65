"""Mix sources to target weights by weighted sampling without replacement.

Every document gets the exponential key of Efraimidis and Spirakis,
``-ln(u) / quality``, with ``u`` hashed from its id, so a rerun draws the same
sample. Read in key order, a source is a weighted random permutation. A source
whose target exceeds its size is first taken whole, as often as it fits; the
rest of the target is filled in key order until the running sum of sizes
reaches it.

Nothing sorts a source as a whole. Sizes are summed over key ranges, the range
where the running sum crosses the budget is found from those sums, and only
that range is sorted. What comes out is one cut-off key per source, so the
documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.operators.joins import broadcast_join

# Documents of one source that a key range holds on average.
ROWS_PER_RANGE = 4_000


def line_variety(text: Column) -> Column:
    """Quality weight in (0, 1]: the share of a text's lines that are distinct."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.size(F.array_distinct(lines)) / F.size(lines)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, null last, get ``weights`` in turn. They
    split ``share`` times all words by weight; a source stops at
    ``max_epochs`` times its size and the others split its excess by weight.
    That is one water level per unit of weight: sorted by the level at which
    they fill up, the first source that stays below the level of those not
    yet full fixes it for all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "level",
            (F.col("all_words") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(after),
        )
        .withColumn("place", F.row_number().over(by_level))
    )
    first_open = F.min(
        F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))
    ).over(everything)
    return filled.select(
        *sizes.columns,
        F.coalesce(
            F.least("most", first_open["level"] * F.col("weight")), F.col("most")
        ).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with a struct ``mix`` of ``size``, ``source_size``, ``target``
    and ``taken``: how many words the mix takes of each document.

    A document is taken whole, zero or more times. ``docs`` has ``doc_id`` and
    ``source``; other columns pass through. The sum of ``taken`` misses a
    source's target by less than the document that fits the last gap best.

    Null sources form a source of their own. Documents without words have size
    0 and are taken with 0 words. Rows that repeat another row's id, source
    and size share its key, so they are taken or left together. An empty table
    gives an empty result.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), size) / 2.0**64 + 0.5
    key = -F.log(F.greatest(drawn, F.lit(2.0**-64))) / F.greatest(quality, F.lit(0.01))
    keyed = docs.withColumn(
        "mix",
        F.struct(
            size.alias("size"),
            key.alias("key"),
            # Names a source, null included, by text that is never null.
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("of"),
        ),
    )
    rows = stored(keyed.select("source", "mix.*"), "mix-keys")
    per_source = rows.groupBy("of", "source").agg(
        F.sum("size").alias("source_size"),
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("key").alias("mean_key"),
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    plan = (
        source_targets(per_source, weights, share, max_epochs)
        .withColumn("epochs", F.coalesce(epochs, F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    cuts = stored(_cut_offs(rows, stored(plan, "mix-plan")), "mix-cuts")
    chosen = broadcast_join(
        keyed.withColumn("_of", F.col("mix.of")),
        cuts.select(F.col("of").alias("_of"), F.struct(*cuts.columns).alias("_cut")),
        "_of",
    )
    extra = (F.col("mix.key") <= F.col("_cut.last_key")) | (
        F.col("mix.key") == F.col("_cut.filler_key")
    )
    times = F.col("_cut.epochs") + F.coalesce(extra, F.lit(False)).cast("bigint")
    return chosen.withColumn(
        "mix",
        F.struct(
            F.col("mix.size").alias("size"),
            F.col("_cut.source_size").alias("source_size"),
            F.col("_cut.target").alias("target"),
            (F.col("mix.size") * times).cast("bigint").alias("taken"),
        ),
    ).drop("_of", "_cut")


def _cut_offs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source: the last key within the budget, and the key of the one
    further document that fills the remaining gap best."""
    with_plan = broadcast_join(
        rows.drop("source"), plan.select("of", "budget", "n_docs", "mean_key"), "of"
    )
    # exp(-key / mean) falls evenly over (0, 1), so the ranges are about even.
    ranged = with_plan.withColumn(
        "range",
        F.floor(
            (1 - F.exp(-F.col("key") / F.col("mean_key")))
            * F.ceil(F.col("n_docs") / ROWS_PER_RANGE)
        ),
    )
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("of", "range")
        .agg(F.sum("size").alias("words"))
        .select("of", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    by_key = Window.partitionBy("of", "range").orderBy("key")
    reached = (
        ranged.join(offsets, ["of", "range"])
        .withColumn("sum", F.col("before") + F.sum("size").over(by_key))
        .where(F.col("sum") <= F.col("budget"))
        .groupBy("of")
        .agg(F.max("key").alias("last_key"), F.max("sum").alias("reached"))
    )
    cuts = stored(
        plan.join(reached, "of", "left")
        .withColumn("gap", F.col("budget") - F.coalesce("reached", F.lit(0)))
        .withColumn("last_key", F.coalesce("last_key", F.lit(-1.0))),
        "mix-reached",
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (
        broadcast_join(rows.drop("source"), cuts.select("of", "gap", "last_key"), "of")
        .where((F.col("key") > F.col("last_key")) & (miss < F.col("gap")))
        .groupBy("of")
        .agg(F.min(F.struct(miss.alias("miss"), "key"))["key"].alias("filler_key"))
    )
    return cuts.join(filler, "of", "left").select(
        "of", "source_size", "target", "epochs", "last_key", "filler_key"
    )
