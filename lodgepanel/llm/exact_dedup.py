"""Exact deduplication that keeps frequent texts out of the shuffle.

A text that fills a large part of a corpus would send all its copies to one task. Misra-Gries
summaries find every digest frequent enough to matter; their winners are determined exactly,
number fewer than the summary has counters, and are broadcast. Copies of frequent texts are
then decided where they lie. All other digests are shuffled the ordinary way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lodgepanel.llm.tables import read_table, written


def misra_gries(counts: Counter, counters: int) -> Counter:
    """``counts`` cut down to at most ``counters`` entries.

    Subtracting the largest count that doesn't fit from all others loses at most the total
    divided by ``counters`` from any entry, over all cuts together.
    """
    if len(counts) <= counters:
        return counts
    least = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - least for key, n in counts.items() if n > least})


def frequent_values(df: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """Fewer than ``counters`` values, among them all that fill over 2 / ``counters`` of the rows.

    Each task summarises its own rows. The summaries' counts add up to no more than the rows,
    so fewer than ``counters`` values can reach the share that is asked for.
    """
    kind = df.schema[column].dataType

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        rows = 0
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = misra_gries(counts, counters)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts, None], batch_type), pa.array([*counts.values(), rows], pa.int64())], ["value", "n"]
        )

    batch_type = pa.binary() if isinstance(kind, T.BinaryType) else pa.string()
    found = df.select(column).where(F.col(column).isNotNull()).mapInArrow(summarise, T.StructType([T.StructField("value", kind), T.StructField("n", T.LongType())]))
    sums = written(found.groupBy("value").agg(F.sum("n").alias("n")), "frequent")
    rows = sums.where(F.col("value").isNull()).agg(F.sum("n")).first()[0] or 0
    return sums.where(F.col("value").isNotNull() & (F.col("n") * counters > rows)).select(F.col("value").alias(column))


def mark_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Which document stays for each text: one row per row of ``docs``, without the texts.

    Returns doc_id, keep_id (the largest doc_id with the same text), group_size, kept and
    text_sha256. A null text counts as empty. Among rows without a doc_id and a text of
    their own none can be named, so all of them stay. Rows that repeat a doc_id and its text
    share one outcome. Other columns are left out, so their names can't clash.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    digests = written(docs.select("doc_id", digest.alias("text_sha256")), "digests")
    choose = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    frequent = frequent_values(digests, "text_sha256", counters)
    winners = written(digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*choose), "winners")
    common = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return common.unionByName(rest).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text, and which one of each group stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))
