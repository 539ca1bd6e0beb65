"""Infer the language mixture of documents by expectation-maximisation.

Character n-grams of labelled documents give each language a likelihood for
every hashed n-gram. A document is cut into short spans, each taken to be in
one language. Expectation-maximisation finds the proportions of a given set of
languages that make the spans most likely. The set grows by one language at a
time, as long as the likelihood gains more than the penalty for a further
language. The language with the largest proportion is the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Hash buckets for n-grams; bounds the model at 256 kB per language.
BUCKETS = 1 << 16
# N-grams of one span, which is taken to be in one language.
SPAN = 24
# Labelled documents per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 3_000
# Rounds of expectation-maximisation; proportions settle within a few.
ROUNDS = 12


def ngrams(text: str) -> np.ndarray:
    """Bucket of every run of three characters of ``text`` in lower case.

    Runs without a letter are left out, so numbers and punctuation say nothing.
    """
    lower = text.lower()
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    # ASCII characters before "a" are digits, white space and punctuation.
    letter = (codes > 0xBF) | ((codes >= 97) & (codes <= 122))
    if not letter.any():
        # The only other letters: the ordinal signs and the micro sign.
        letter = np.isin(codes, [0xAA, 0xB5, 0xBA])
    codes = np.where(letter, codes, np.uint32(32))
    if len(codes) < 3:
        codes = np.concatenate([codes, np.full(3 - len(codes), 32, dtype=np.uint32)])
        letter = codes != 32
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
    mixed = (mixed ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(16))[letter[:-2] | letter[1:-1] | letter[2:]]


@dataclass
class LanguageModel:
    """``log_likelihood[bucket, language]`` for ``languages``."""

    languages: list[str]
    log_likelihood: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Proportions of the languages of a text; empty without letters."""
        grams = ngrams(text or "")
        if not any(map(str.isalpha, text or "")) or not len(grams) or not self.languages:
            return {}
        starts = np.arange(0, len(grams), SPAN)
        spans = np.add.reduceat(self.log_likelihood[grams], starts, axis=0, dtype=np.float64)
        # Overlapping n-grams repeat each character three times.
        spans /= 3
        best = spans.max(axis=1, keepdims=True)
        likelihood = np.exp(spans - best)
        penalty = 3 * math.log(len(spans) + 1)
        chosen = [int(spans.sum(axis=0).argmax())]
        parts, score = np.ones(1), float((spans[:, chosen] - best).sum())
        while len(chosen) < len(self.languages):
            # The language that explains most where the chosen ones explain least.
            mixed = likelihood[:, chosen] @ parts
            gain = np.log1p(likelihood / np.maximum(mixed, 1e-300)[:, None]).sum(axis=0)
            gain[chosen] = -np.inf
            wider = [*chosen, int(gain.argmax())]
            wider_parts, wider_score = _proportions(likelihood[:, wider])
            if wider_score - score <= penalty:
                break
            chosen, parts, score = wider, wider_parts, wider_score
        return {self.languages[k]: float(p) for k, p in zip(chosen, parts)}


def _proportions(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns and the log-likelihood they reach."""
    parts = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        mixed = likelihood @ parts
        parts = parts * (likelihood / np.maximum(mixed, 1e-300)[:, None]).mean(axis=0)
    return parts, float(np.log(np.maximum(likelihood @ parts, 1e-300)).sum())


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram likelihoods from rows with ``text`` and ``lang``.

    About ``per_language`` rows of each language are used, picked by a hash of
    their text; rows with a null text or language are left out. Only one count
    per language and n-gram bucket reaches the driver.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))
    share = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))]
    )
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(drawn < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(ngrams(text), minlength=BUCKETS)
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    rows = (
        sample.mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[rows["bucket"], rows["lang"].map(languages.index)] += rows["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its share ``score`` and the whole ``mixture``.

    Texts that are null or have no letter get ``und``, score 0 and an empty
    mixture. Other columns pass through; those named like a result column are
    replaced.
    """

    @F.pandas_udf("lang_pred string, score double, mixture map<string, double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        mixtures = [model.mixture(text) for text in texts]
        leading = [max(m, key=m.get) if m else "und" for m in mixtures]
        return pd.DataFrame(
            {
                "lang_pred": leading,
                "score": [min(1.0, m.get(lang, 0.0)) for m, lang in zip(mixtures, leading)],
                "mixture": mixtures,
            }
        )

    names = ["lang_pred", "score", "mixture"]
    # Without the mark, a filter on the result would run the function again.
    once = predict.asNondeterministic()
    found = docs.drop(*names).withColumn("_language", once(F.col("text")))
    return found.withColumns({n: F.col("_language")[n] for n in names}).drop("_language")
