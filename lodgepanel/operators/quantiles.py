"""Exact per-group quantiles without holding a whole group in one task.

``percentile``/``median`` keep every distinct value of a group in one aggregation
buffer, which does not survive a group holding a large share of all rows. For large
groups an approximate pass (``percentile_approx`` with rank error at most n / accuracy) brackets
each wanted rank; a second pass counts the values below the bracket and ranks only the
few distinct values inside it. The answer is exact, interpolated linearly between order
statistics at position 1 + (n - 1) p.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepanel.workspace import sized_lookup


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    small_group: int = 50000,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and ``q<i>`` for each probability.

    Groups of at most ``small_group`` values use Spark's exact ``percentile`` (its buffer
    is bounded by that size). Larger groups are bracketed by an approximate pass and
    finished exactly inside the bracket; with ``small_group >= 2 * accuracy`` the bracket
    always holds the two order statistics the interpolation needs. Quantiles are NULL
    for a group without values.

    The per-group statistics (one row per group) are broadcast back to the values, so
    ``keys`` must have a number of groups bounded by the domain (countries, predictors,
    months), never one that grows with the rows.
    """
    keys = list(keys)
    eps = 2.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds: list[float] = []
    for p in probs:
        bounds += [max(0.0, p - eps), min(1.0, p + eps)]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", bounds, accuracy).alias("_a")
    )
    # One row per group: bounded by the number of groups, hence broadcast.
    sized = vals.join(F.broadcast(stats.select(*keys, "_n")), keys)
    small = (
        sized.where(F.col("_n") <= small_group)
        .groupBy(*keys)
        .agg(F.percentile("_v", [float(p) for p in probs]).alias("_q"))
        .select(*keys, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    )
    large_stats = stats.where(F.col("_n") > small_group)
    brackets = large_stats.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pi"),
                        F.lit(float(p)).alias("p"),
                        F.col("_a")[2 * i].alias("lo"),
                        F.col("_a")[2 * i + 1].alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_b"),
    ).select(*keys, "_n", "_b.*")
    cand = sized.where(F.col("_n") > small_group).drop("_n").join(F.broadcast(brackets), keys)
    below = cand.groupBy(*keys, "pi").agg(F.count_if(F.col("_v") < F.col("lo")).alias("_below"))
    inside = (
        cand.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        .groupBy(*keys, "pi", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "pi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, [*keys, "pi"]).join(brackets.select(*keys, "pi", "p", "_n"), [*keys, "pi"])
    ranked = ranked.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    h = (F.col("_n") - 1) * F.col("p") + 1
    ranked = ranked.withColumn("_h", h).withColumn("_r_lo", F.floor("_h")).withColumn("_r_hi", F.ceil("_h"))
    picked = ranked.groupBy(*keys, "pi").agg(
        F.first("_h").alias("_h"),
        F.min(F.when(F.col("_cum") >= F.col("_r_lo"), F.col("_v"))).alias("_v_lo"),
        F.min(F.when(F.col("_cum") >= F.col("_r_hi"), F.col("_v"))).alias("_v_hi"),
    )
    q = F.col("_v_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_v_hi") - F.col("_v_lo"))
    per = picked.select(*keys, "pi", q.alias("_q"))
    large = per.groupBy(*keys).pivot("pi", list(range(len(probs)))).agg(F.first("_q"))
    large = large.select(*keys, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
    quantiles = small.unionByName(large)
    groups = df.select(*keys).distinct()
    return groups.join(stats.select(*keys, "_n"), keys, "left").join(quantiles, keys, "left").select(
        *keys, F.coalesce(F.col("_n"), F.lit(0)).alias("n"), *[f"q{i}" for i in range(len(probs))]
    )


def exact_medians(df: DataFrame, key: str, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact median of every column per group of ``key``: key, variable, median.

    The mean of the two middle values where their number is even, NULL where a column has
    none. One wide aggregate brackets the medians of all columns and another counts the values
    below the brackets and at their ends. Only values strictly inside a bracket, about
    4 / ``accuracy`` of a large group, are counted one by one, so rows are never unpivoted.
    ``key`` must have a bounded number of groups (countries), never null: brackets are broadcast.
    """
    near = [0.5 - 2.0 / accuracy, 0.5 + 2.0 / accuracy]
    values = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    found = values.groupBy(key).agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, near, accuracy).alias("ends")).alias(f"_{c}") for c in columns])
    brackets = sized_lookup(found.select(key, *[F.struct(f"_{c}.n", F.col(f"_{c}.ends")[0].alias("lo"), F.col(f"_{c}.ends")[1].alias("hi")).alias(f"_{c}") for c in columns]))
    held = values.join(brackets, key)
    ends = [F.struct(F.lit(c).alias("variable"), f"_{c}.*", f"#{c}.*") for c in columns]
    edges = bracket_counts(held, key, columns).join(brackets, key).select(key, F.explode(F.array(*ends)).alias("e")).select(key, "e.*")
    edges = sized_lookup(edges)
    inner = [F.when((F.col(c) > F.col(f"_{c}.lo")) & (F.col(c) < F.col(f"_{c}.hi")), F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"))) for c in columns]
    inside = held.select(key, F.explode(F.array_compact(F.array(*inner))).alias("x")).groupBy(key, "x.variable", "x.value").agg(F.count(F.lit(1)).alias("rows"))
    ends = edges.select(key, "variable", F.explode(F.array(F.struct(F.col("lo").alias("value"), (F.col("below") + F.col("first")).alias("rows")), F.struct(F.col("hi").alias("value"), F.col("last").alias("rows")))).alias("x"))
    upto = Window.partitionBy(key, "variable").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.unionByName(ends.select(key, "variable", "x.*")).where("rows > 0").withColumn("upto", F.sum("rows").over(upto))
    least = [F.min(F.when(2 * F.col("upto") >= F.col("n") + more, F.col("value"))) for more in (0, 1)]
    middle = ranked.join(edges.select(key, "variable", "n"), [key, "variable"]).groupBy(key, "variable").agg(((least[0] + least[1]) / 2).alias("median"))
    return edges.select(key, "variable").join(middle, [key, "variable"], "left")


def bracket_counts(held: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per ``key`` and column, in ``#<column>``: how many values lie below the bracket in
    ``_<column>``, at its lower and at its upper end. Plain counts only, so no row is ever sorted."""

    def counts(c: str):
        lo, hi = F.col(f"_{c}.lo"), F.col(f"_{c}.hi")
        return F.struct(
            F.count_if(F.col(c) < lo).alias("below"),
            F.count_if(F.col(c) == lo).alias("first"),
            F.count_if((F.col(c) == hi) & (hi > lo)).alias("last"),
        ).alias(f"#{c}")

    return held.groupBy(key).agg(*map(counts, columns))


def approx_medians(df: DataFrame, key: str, columns: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Approximate median of every column per group of ``key``: key, variable, median.

    A median is one of the values whose rank is within n / accuracy of n / 2, NULL where a column
    has none. One wide aggregate finds them all, so rows are never unpivoted.
    """
    found = df.groupBy(key).agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns])
    return found.unpivot([key], list(columns), "variable", "median")
