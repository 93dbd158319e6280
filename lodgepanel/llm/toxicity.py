"""Toxic passages by maximum-scoring segment search.

Words, and the beginnings of longer words, get a weight: the log-odds of finding them in toxic
rather than in clean documents, with a Dirichlet prior that shrinks what is rarely seen. In a
text, toxic words add their weights and all others cost a little, so toxic passages are the
segments with the highest sums. A linear scan finds all of them. How high a sum a clean text
of the same length reaches by chance follows an extreme-value distribution; it turns the
sums of all passages into one significance, and that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm.sampling import bounded_sample, id_remainder
from lodgepanel.llm.tables import read_table, written

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(4, 9)
NEUTRAL = -0.1  # weight of a word that isn't toxic
KNOWN_WORDS = 500_000


def units(word: str) -> list[str]:
    """A word and its beginnings, which are marked with a hyphen."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if n < len(word))]


def top_segments(places: list[int], weights: list[float], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal segments: first place, last place and sum, in order.

    ``places`` are the positions with positive ``weights``; all others weigh ``neutral``. Each
    open segment knows the sums before and after it, and which earlier one began lower.
    """
    first, last, before, after, lower = [], [], [], [], []
    gained = 0.0
    for done, (place, weight) in enumerate(zip(places, weights, strict=True)):
        start, low = place, gained + neutral * (place - done)
        gained += weight
        high = gained + neutral * (place - done)
        j = len(first) - 1
        while True:
            while j >= 0 and before[j] >= low:
                j = lower[j]
            if j < 0 or after[j] >= high:
                break
            start, low = first[j], before[j]
            for own in (first, last, before, after):
                del own[j:]
            link = lower[j]
            del lower[j:]
            j = link
        for own, value in ((first, start), (last, place), (before, low), (after, high), (lower, j)):
            own.append(value)
    return [(a, b, high - low) for a, b, low, high in zip(first, last, before, after, strict=True)]


@dataclass
class ToxicityModel:
    """Weights of toxic units, parameters of chance scores, and how significance maps to labels."""

    weights: dict[str, float]
    rate: float = 1.0
    scale: float = 0.1
    slope: float = 1.0
    intercept: float = -5.0
    known: dict[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            value = self.known[word] = max((self.weights.get(u, 0.0) for u in units(word)), default=0.0)
        return value

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and first word, last word and sum of each toxic segment."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found = list(map(self.weight, WORD.findall(text.lower())))
        places = np.flatnonzero(found).tolist()
        return len(found), top_segments(places, [found[k] for k in places])

    def significance(self, words: int, sums: list[float]) -> float:
        """Minus the logarithm of the chance that a clean text has passages like these.

        The best r sums are judged together, for whichever r is the least likely; the sum of r
        normalised scores has a known tail, and each larger r is charged for being tried.
        """
        total, best = 0.0, 0.0
        for r, value in enumerate(sorted(sums, reverse=True), 1):
            total += self.rate * value - math.log(self.scale * words + 1)
            if total > 0:
                tail = total - (r - 1) * math.log(total + 1) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2)
                best = max(best, min(tail, 2 * total))
        return best

    def score(self, significance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.minimum(significance, 60), -50, 50)))


def unit_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each unit occurs; for the unit "" all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {u for word in set(WORD.findall((text or "").lower())) for u in units(word)}
                seen[toxic].update(own)
                seen[toxic][""] += 1
        names = list(seen[0] | seen[1])
        columns = [pa.array(names, pa.string()), *(pa.array([c[u] for u in names], pa.int64()) for c in seen)]
        yield pa.RecordBatch.from_arrays(columns, ["unit", "clean", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(count, "unit string, clean long, toxic long").groupBy("unit").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def toxic_weights(counts: DataFrame, prior: float = 1.0, least_z: float = 4.0) -> dict[str, float]:
    """Log-odds of units that are significantly more frequent in toxic documents.

    ``prior`` is the number of documents of each kind that the Dirichlet prior adds, spread
    as the unit is over both kinds together.
    """
    total = counts.where(F.col("unit") == "").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return {}
    share = (F.col("toxic") + F.col("clean")) / float(total["toxic"] + total["clean"])
    toxic, clean = F.col("toxic") + prior * share + 0.01, F.col("clean") + prior * share + 0.01
    odds = F.log(toxic / float(total["toxic"] + prior)) - F.log(clean / float(total["clean"] + prior))
    spread = F.sqrt(1 / toxic + 1 / F.greatest(clean, F.lit(0.5)))
    chosen = counts.where((F.col("unit") != "") & (F.col("toxic") >= 3)).select("unit", odds.alias("odds"), spread.alias("spread"))
    # Bounded by the size of the training sample.
    rows = chosen.where((F.col("odds") > 1) & (F.col("odds") > least_z * F.least("spread", F.lit(0.8)))).collect()
    return {row["unit"]: min(row["odds"], 6.0) for row in rows}


def fit_toxicity(labelled: DataFrame, bound: int = 30_000) -> ToxicityModel:
    """A model of the labels ``toxic`` (0 or 1) of about ``bound`` texts at most.

    Without both kinds of labels, every text gets the same low score.
    """
    sample = bounded_sample(labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()), F.col("doc_id"), bound)
    sample = written(sample.select("doc_id", "text", "toxic"), "toxicity-sample")
    model = ToxicityModel(toxic_weights(written(unit_counts(sample), "toxicity-units")))
    if not model.weights:
        return model

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(text) for text in batch.column(0).to_pylist()]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, ["words", "sums", "toxic"])

    # One short row for each text of the bounded sample.
    seen = sample.select("text", "toxic").mapInArrow(scan, "words long, sums array<double>, toxic int").toPandas()
    clean = seen[seen["toxic"] == 0]
    best = np.array([max(s, default=0.0) for s in clean["sums"]])
    if (best > 0).sum() >= 10:
        # Above a first threshold, chance maxima fall off exponentially: rate and scale of their tail.
        least = float(np.quantile(best[best > 0], 0.2))
        model.rate = float(np.clip(1 / max(np.mean(best[best >= least] - least), 1e-6), 0.2, 2.0))
        model.scale = float(max((best >= least).sum() * math.exp(model.rate * least) / max(clean["words"].sum(), 1), 1e-6))
    x = np.minimum([model.significance(n, list(s)) for n, s in zip(seen["words"], seen["sums"], strict=True)], 60)
    y = seen["toxic"].to_numpy("f8")
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(100):  # logistic regression; a small ridge keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -50, 50)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    model.intercept, model.slope, model.known = float(beta[0]), float(max(beta[1], 0.0)), {}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``passages``, which replace columns of those names.

    Passages give the first and last word, counted from 0, and the sum of weights. Texts that
    are null or empty have none and get the score of a text without toxic words.
    """

    @F.pandas_udf("score double, passages array<struct<first:long,last:long,weight:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [model.passages(text or "") for text in texts]
        scores = model.score(np.array([model.significance(n, [s for *_, s in x]) for n, x in found]))
        return pd.DataFrame({"score": scores, "passages": [[dict(zip(("first", "last", "weight"), p, strict=True)) for p in x] for _, x in found]})

    scanned = docs.drop("toxicity", "passages").withColumn("__found", scan("text"))
    return scanned.withColumns({"toxicity": F.col("__found.score"), "passages": F.col("__found.passages")}).drop("__found")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their labels. A document labelled more than once counts as toxic if any label says so."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )
