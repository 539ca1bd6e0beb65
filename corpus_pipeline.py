"""Turn stored documents into packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the folder of tables, and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` applies them one after the
other and stores what lies between, so a failed run repeats no earlier stage's
work within a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import language, lines, mixing, packing, similar_sets
from verdant.llm.storage import stored, word_count
from verdant.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all; label those without a label.

    A document is rejected only if its text is null or has no letter.
    """
    found = language.identify_languages(docs, language.fit_languages(docs))
    return (
        found.where(F.col("lang_pred") != "und")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(COLUMNS)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share to the first of them.

    Documents that consist of such lines alone go.
    """
    found = lines.drop_common_lines(docs, min_docs=10, keep_first=True)
    return (
        found.where((F.col("n_dropped") == 0) | (F.trim("kept_text") != ""))
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.col("kept_text")))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(COLUMNS)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Documents are told apart by id and text, so one that shares its id with a
    removed document stays. Of rows equal in both, one stays.
    """
    linked = similar_sets.link_similar_texts(docs)
    key = ["doc_id", "text_hash"]
    marks = stored(
        linked.groupBy(*key)
        .agg(F.first("is_first").alias("is_first"), F.count("*").alias("rows"))
        .where("not is_first or rows > 1"),
        "similar-documents",
    )
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))

    def among(rows: DataFrame, how: str) -> DataFrame:
        same = [keyed[c].eqNullSafe(rows[c]) for c in key]
        return keyed.join(rows, same[0] & same[1], how)

    kept = among(marks, "left_anti")
    repeated = marks.where("is_first")
    if not repeated.isEmpty():
        kept = kept.unionByName(among(repeated, "left_semi").dropDuplicates(key))
    return kept.select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    mixed = mixing.mix_sources(
        docs, size=word_count(F.col("text")), quality=mixing.line_variety(F.col("text"))
    )
    times = F.expr("int(mix.taken / mix.size)")
    return (
        mixed.where("mix.taken > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, capacity=4096, end_id=1, keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
