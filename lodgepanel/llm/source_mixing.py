"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the tokens that a model is trained on. A document of a
source is repeated as often as its source's repetition rate says, on average: the number of
copies is a Poisson variable with that mean, inverted from a hash of the document. It needs
no coordination between tasks, gives the same mix on every run, and treats all documents of a
source alike. The copies are spread over the whole corpus in hash order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgepanel.llm.tables import read_table, written

BROADCAST_ENTRIES = 2_000_000  # chances in all tables together; 16 MB


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Per source ``rate`` and ``sums``, the chances of at most 0, 1, 2, ... repetitions.

    They end where nothing measurable is left. The work is in proportion to the rate.
    """
    rate, k = F.col("rate"), F.col("k")
    so_far = Window.partitionBy("source").orderBy("k")
    most = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    chance = F.when(k == 0, F.exp(-rate)).when(rate > 0, F.exp(k * F.log(rate) - rate - F.col("log_factorial"))).otherwise(0.0)
    return (
        rates.select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
        .withColumn("log_factorial", F.sum(F.log(F.greatest(k, F.lit(1)))).over(so_far))
        .withColumn("sum", F.sum(chance).over(so_far))
        .groupBy("source")
        .agg(F.max("rate").alias("rate"), F.array_sort(F.collect_list("sum")).alias("sums"))
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, epochs: float, temperature: float) -> DataFrame:
    """Per source its size, target weight and mean number of repetitions.

    Sizes are characters, plus one for each document. With ``weights``, sources not named
    there get none. Without them, a source weighs its size to the power of ``temperature``:
    1 leaves the mix as it is, 0 makes all sources equal.
    """
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    share = F.col("weight") / F.col("all_weights")
    return weighed.join(F.broadcast(total)).select(
        "source", share.alias("target_weight"), (epochs * share * F.col("all_sizes") / F.col("size")).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, temperature: float = 0.7, seed: int = 0
) -> DataFrame:
    """``docs`` with each row repeated to meet the target weights, in hash order.

    ``epochs`` is the size of the result in sizes of the input. Adds ``copy`` (from 0),
    ``copies`` and ``repetition_rate``, which replace columns of those names. Documents with
    a null source form a source of their own. Rows equal in doc_id and text draw the same
    number of copies. An empty table stays empty.
    """
    if weights is not None and (min(weights.values(), default=0) < 0 or not math.fsum(weights.values())):
        raise ValueError("weights need a positive sum and no negative value")
    docs = docs.drop("copy", "copies", "repetition_rate")
    rates = repetition_rates(docs, weights, epochs, temperature)
    tables = written(poisson_tables(rates).toDF("__source", "repetition_rate", "__sums"), "repetitions")
    entries = tables.agg(F.sum(F.size("__sums"))).first()[0] or 0
    lookup = F.broadcast(tables) if entries <= BROADCAST_ENTRIES else tables
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) * F.lit(2.0**-53)
    order = F.xxhash64("doc_id", "copy", "text", F.lit(seed + 1))
    return (
        docs.join(lookup, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__drawn", drawn)
        .withColumn("copies", F.size(F.filter("__sums", lambda below: below <= F.col("__drawn"))))
        .drop("__source", "__sums", "__drawn")
        .where(F.col("copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("__order", order)
        .repartition("__order")
        .sortWithinPartitions("__order")
        .drop("__order")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that large sources don't drown out small ones."""
    return mix_sources(read_table(spark, data_dir, "documents"))
