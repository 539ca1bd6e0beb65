"""The operators applied to the stored tables with production settings.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import (
    collocations,
    contamination,
    fingerprints,
    hard_negatives,
    language,
    lines,
    mixing,
    packing,
    page_text,
    passages,
    similar_sets,
    url_rules,
    vectors,
)
from verdant.llm.storage import stored, word_count
from verdant.tables import read_table


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(
        docs.select("doc_id", "source", "text"),
        size=word_count(F.col("text")),
        quality=mixing.line_variety(F.col("text")),
    )
    return mixed.select("doc_id", "mix.*")


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_common_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


# Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and deciding rule for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, picked by their id, is held out of training.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(
        F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False)
    )
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and survival of every embedding at cosine 0.9."""
    linked = vectors.link_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def pack_token_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Every document's pieces, packed into sequences of 4096 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer, capacity=4096, end_id=1).drop("ids")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five words, similarity 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return similar_sets.link_similar_texts(docs, percent=80, words=5).select(
        "doc_id", "n_shingles", "component_id"
    )


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one has."""
    docs = read_table(spark, data_dir, "documents")
    return passages.remove_repeated_passages(docs, window=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words it shares with benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), window=10)
    items = F.col("leaks.items")
    return stored(
        found.select(
            "doc_id",
            "leaks.n_words",
            "leaks.n_hit",
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("leaks.n_hit") > 0).alias("contaminated"),
            "leaks.matches",
        ),
        "leaks",
    )


def mine_vector_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, by id.

    Every seventh embedding gets the next label first, so that labels disagree
    with what vectors are near.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        vectors.withColumn("label", label), is_anchor=F.col("vec_id") % 50 == 0
    )


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
