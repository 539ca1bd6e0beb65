"""Drop lines that many documents share, remembered in levelled sorted runs.

A run is a stored table of line keys, sorted by key, with the number of
documents that hold each key. A batch of documents first anti-joins the keys
already known to be common, then adds the counts of its other lines as a new
run. When a level holds ``FANOUT`` runs, they are merged into one run of the
next level, so a key is rewritten once per level and a look-up reads few runs.
After the last batch, every line whose key is common goes from every document,
the first ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import WHITE_SPACE, ascii_lower, stored
from verdant.operators.joins import broadcast_join

# Runs of one level that are merged into a run of the next level.
FANOUT = 3


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """128-bit digest of a line without outer white space and ASCII case;
    null for a line of white space alone."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.md5(ascii_lower(bare)))


class LineRuns:
    """Counts of documents per line key, in sorted runs on levels.

    ``min_docs`` is the number of documents that makes a key common.
    """

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, batch: DataFrame) -> None:
        """Add a batch: one row (``key``, ``n_docs``) per key."""
        if any(self.levels):
            batch = batch.join(self.common(), "key", "left_anti")
        level, run = 0, self._sorted_run(batch)
        while len(self.levels[level]) == FANOUT - 1:
            merged = _summed([*self.levels[level], run])
            self.levels[level] = []
            level, run = level + 1, self._sorted_run(merged)
            if level == len(self.levels):
                self.levels.append([])
        self.levels[level].append(run)

    def common(self) -> DataFrame:
        """Every key that at least ``min_docs`` documents of the batches so far hold."""
        runs = [run for level in self.levels for run in level]
        return _summed(runs).where(F.col("n_docs") >= self.min_docs).select("key")

    def _sorted_run(self, keys: DataFrame) -> DataFrame:
        return stored(keys.sortWithinPartitions("key"), "line-run")


def _summed(runs: list[DataFrame]) -> DataFrame:
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, keep_first: bool = False
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines that agree but for outer white space and ASCII case are the same
    line. Those found in at least ``min_docs`` documents are dropped
    everywhere; with ``keep_first`` the first document that brought one keeps
    it. Lines of white space alone always stay.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through. Every
    row counts as a document, repeated rows too. A null or empty text has one
    empty line and gives an empty ``kept_text``.
    """
    document = [F.col("doc_id").alias("_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_th")]
    keys = stored(
        docs.select(*document, F.transform(text_lines(F.col("text")), line_key).alias("keys"))
        .withColumn("batch", F.pmod(F.xxhash64("_id", "_th"), F.lit(batches)).cast("int")),
        "line-keys",
        "batch",
    )
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(
            keys.where(F.col("batch") == batch)
            .select("_id", F.explode(F.array_distinct("keys")).alias("key"))
            .where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_docs"))
        )
    common = stored(runs.common(), "common-lines")

    lines = keys.select("_id", "_th", F.posexplode("keys").alias("pos", "key"))
    drop = F.col("first").isNotNull()
    if keep_first:
        # Documents without an id come last; a text hash tells equal ids apart.
        document_order = F.struct(F.col("_id").isNull(), "_id", "_th")
        common = stored(
            broadcast_join(lines, common, "key").groupBy("key").agg(F.min(document_order).alias("first")),
            "first-holders",
        )
        drop = drop & (F.col("first") != document_order)
    else:
        common = common.withColumn("first", F.lit(True))
    flags = (
        broadcast_join(lines, common, "key", "left")
        .groupBy("_id", "_th")
        .agg(F.collect_set(F.struct("pos", F.coalesce(drop, F.lit(False)).alias("drop"))).alias("f"))
        .where(F.exists("f", lambda x: x["drop"]))
        .select(
            F.col("_id").alias("_id2"),
            F.col("_th").alias("_th2"),
            F.transform(F.array_sort("f"), lambda x: x["drop"]).alias("_drop"),
        )
    )
    all_lines = text_lines(F.col("text"))
    kept = F.filter(all_lines, lambda _, i: ~F.coalesce(F.get("_drop", i), F.lit(False)))
    return (
        docs.withColumns({"_id": document[0], "_th": document[1]})
        .join(flags, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_th") == F.col("_th2")), "left")
        .withColumn("kept_text", F.array_join(kept, "\n"))
        .withColumn("n_lines", F.size(all_lines).cast("bigint"))
        .withColumn(
            "n_dropped",
            F.coalesce(F.size(F.filter("_drop", lambda x: x)), F.lit(0)).cast("bigint"),
        )
        .drop("_id", "_th", "_id2", "_th2", "_drop")
    )
