"""Language identification by naive Bayes over hashed character n-grams.

Three characters in a row fall into one of a fixed number of buckets. Training counts the
buckets per language; the matrix of their log-probabilities goes to every task, which adds up
the rows of all n-grams of a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm.sampling import bounded_sample, id_remainder
from lodgepanel.llm.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
CHARS_AT_ONCE = 1 << 19


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every three characters of a text, its ends padded with blanks."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of languages, and of buckets (rows) in each language (columns)."""

    languages: list[str]
    prior: np.ndarray
    buckets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        known = [k for k, text in enumerate(texts) if text and LETTER.search(text)]
        while known:
            some, chars = [], 0
            while known and chars < CHARS_AT_ONCE:
                chars += len(texts[known[-1]])
                some.append(known.pop())
            found = [ngram_buckets(texts[k]) for k in some]
            begins = np.cumsum([0, *map(len, found[:-1])])
            odds = np.add.reduceat(self.buckets[np.concatenate(found)], begins, axis=0, dtype="f8") + self.prior
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            for k, best, total in zip(some, odds.argmax(axis=1), odds.sum(axis=1), strict=True):
                names[k], scores[k] = self.languages[best], 1 / total
        return names, scores


def fit_languages(labelled: DataFrame, bound: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """A model of the ``lang`` of about ``bound`` texts at most; rows without either are left out."""
    sample = bounded_sample(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), F.col("text"), bound)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[lang] = seen.get(lang, 0) + np.bincount(ngram_buckets(text), minlength=BUCKETS)
                texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in seen.items():
            full = np.flatnonzero(counts)
            bucket, n = np.append(full, -1), np.append(counts[full], texts[lang])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(bucket), pa.array(n)], ["lang", "bucket", "n"])

    sums = sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    # At most one row for each language and bucket.
    rows = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS + 1, len(languages)), smoothing)
    counts[rows["bucket"].to_numpy("i8"), np.searchsorted(languages, rows["lang"])] += rows["n"].to_numpy("f8")
    texts, buckets = counts[-1], counts[:-1]
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(buckets / buckets.sum(axis=0)).astype("f4"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    Texts that are null or have no letter are "und" with score 0; so are all texts if there
    was nothing to learn from.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    found = docs.drop("lang_pred", "score").withColumn("__found", predict("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
