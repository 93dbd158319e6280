"""Grouped aggregates over the panel.

All of them are plain ``groupBy``/``agg`` plans, so Spark computes a map-side partial
aggregate before the shuffle; results are at most (groups x months) rows. Windows appear
only over those aggregated results, never over panel rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import period_date, period_year_int, year_quarter
from lodgepanel.schema import AREA_LEVELS


def total(y: str) -> Column:
    """Sum of a measure, NULLs skipped, 0 when every value is NULL."""
    return F.coalesce(F.sum(y), F.lit(0)).cast("long")


def group_totals(df: DataFrame, by: str | Sequence[str], y: str, name: str = "total") -> DataFrame:
    """Sum of ``y`` per group, 0 for an all-NULL group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(total(y).alias(name))


def top_groups(df: DataFrame, g: str, y: str, k: int = 5) -> DataFrame:
    """The ``k`` groups with the largest total of ``y``; ties go to the lower key.

    Columns: ``rank`` (1 = largest), ``g``, ``total``. The window runs over the group
    totals only, which hold one row per group.
    """
    totals = group_totals(df, g, y)
    w = Window.orderBy(F.desc("total"), F.asc_nulls_last(g))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("rank", g, "total")


def keep_groups(df: DataFrame, groups: DataFrame, g: str) -> DataFrame:
    """Rows of ``df`` whose ``g`` is among ``groups[g]``; NULL matches NULL.

    ``groups`` is a short list (a top-k result), so it is broadcast.
    """
    keys = F.broadcast(groups.select(F.col(g).alias("_key")).distinct())
    return df.join(keys, df[g].eqNullSafe(keys["_key"]), "left_semi")


def with_period_calendar(df: DataFrame, period: str = "period") -> DataFrame:
    """Adds ``date``, ``year`` and ``quarter`` of an int period."""
    return df.withColumns(
        {
            "date": period_date(period),
            "year": period_year_int(period),
        }
    ).withColumn("quarter", year_quarter("date"))


def mean_and_count(y: str) -> list[Column]:
    """Average of non-NULL ``y`` (NULL if none) and the count of non-NULL values."""
    return [F.avg(y).alias("mean"), F.count(y).alias("n_values")]


def area_month_means(panel: DataFrame, y: str, levels: Sequence[str] = AREA_LEVELS) -> DataFrame:
    """Mean of ``y`` per (area code, month) at each level, pooled across countries.

    A code is the level's own column alone, so equal codes under different parents merge;
    NULL codes form one group. Columns: level, code, date, mean, n_values.
    """
    dated = panel.select(*levels, period_date("period").alias("date"), y)
    parts = [
        dated.groupBy(F.col(level).alias("code"), "date")
        .agg(*mean_and_count(y))
        .select(F.lit(level).alias("level"), "code", "date", "mean", "n_values")
        for level in levels
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def area_means_full_path(panel: DataFrame, y: str) -> DataFrame:
    """Mean of ``y`` per month for areas named by their full code path.

    Level 'province' groups by province, 'county' by (province, county), 'municipality'
    by all three; the columns below a level are NULL.
    """
    dated = panel.select("province", "county", "municipality", period_date("period").alias("date"), y)
    paths = {
        "province": ["province"],
        "county": ["province", "county"],
        "municipality": ["province", "county", "municipality"],
    }
    out = None
    for level, keys in paths.items():
        part = dated.groupBy(*keys, "date").agg(*mean_and_count(y))
        cols = [
            F.col(c) if c in keys else F.lit(None).cast("int").alias(c) for c in ("province", "county", "municipality")
        ]
        part = part.select(F.lit(level).alias("level"), *cols, "date", "mean", "n_values")
        out = part if out is None else out.unionByName(part)
    return out


def quarter_means(panel: DataFrame, y: str) -> DataFrame:
    """Mean of ``y`` per calendar quarter (a number such as 2018.3) over the whole panel."""
    return (
        panel.select(year_quarter(period_date("period")).alias("quarter"), y)
        .groupBy("quarter")
        .agg(*mean_and_count(y))
    )


def monthly_totals(panel: DataFrame) -> DataFrame:
    """Tourists and nights per month and the number of establishments reporting."""
    return panel.groupBy(period_date("period").alias("date")).agg(
        total("tourists").alias("tourists"),
        total("nights").alias("nights"),
        F.count_distinct("unit_id").alias("n_units"),
    )


def mean_per_establishment(panel: DataFrame) -> DataFrame:
    """Monthly totals divided by the number of establishments with a row that month."""
    return monthly_totals(panel).select(
        "date",
        F.try_divide(F.col("tourists").cast("double"), F.col("n_units")).alias("tourists_per_unit"),
        F.try_divide(F.col("nights").cast("double"), F.col("n_units")).alias("nights_per_unit"),
    )


def country_totals(panel: DataFrame) -> DataFrame:
    """Tourists, nights and rows per country."""
    return panel.groupBy("country").agg(
        total("tourists").alias("tourists_total"),
        total("nights").alias("nights_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def group_series(panel: DataFrame, g: str, y: str) -> DataFrame:
    """Monthly total of ``y`` per group."""
    return panel.groupBy(g, period_date("period").alias("date")).agg(total(y).alias("total"))


def province_year_totals(panel: DataFrame) -> DataFrame:
    """Tourists and nights per province and year, with the province's share of the year."""
    per = panel.groupBy("province", period_year_int("period").alias("year")).agg(
        total("tourists").alias("tourists"), total("nights").alias("nights")
    )
    year_total = F.sum("tourists").over(Window.partitionBy("year"))
    return per.withColumn(
        "share_tourists",
        F.when(year_total != 0, F.col("tourists") / year_total.cast("double")),
    )


def country_year_ranking(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Nights per country and year, ranked within the year (ties share a rank)."""
    per = panel.groupBy(period_year_int("period").alias("year"), "country").agg(total("nights").alias("nights"))
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("nights"))))
    names = F.broadcast(countries.select("country", "name"))
    return ranked.join(names, "country", "left").select("year", "country", "name", "nights", "rank")


def year_over_year(panel: DataFrame, y: str, g: str = "country") -> DataFrame:
    """Monthly totals per group next to the total twelve months earlier and their ratio."""
    cur = group_series(panel, g, y)
    prior = cur.select(
        F.col(g).alias("_g"), F.add_months("date", 12).alias("_date"), F.col("total").alias("prior_total")
    )
    joined = cur.join(prior, cur[g].eqNullSafe(prior["_g"]) & (cur["date"] == prior["_date"]), "left")
    return joined.select(
        g,
        "date",
        "total",
        "prior_total",
        F.when(F.col("prior_total") != 0, F.col("total") / F.col("prior_total").cast("double")).alias("ratio"),
    )


def quantiles_by_group(
    df: DataFrame, g: str, measures: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of each measure per group (rank error at most n / accuracy).

    Columns: ``g``, measure, n_values and one column per probability (q1, median, q3 for
    the default quartiles).
    """
    stacked = df.select(
        g,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias(
            "m"
        ),
    ).select(g, "m.measure", "m.v")
    names = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    q = F.percentile_approx("v", list(probs), accuracy)
    agg = stacked.groupBy(g, "measure").agg(F.count("v").alias("n_values"), q.alias("_q"))
    return agg.select(
        g,
        "measure",
        "n_values",
        *[F.col("_q")[i].alias(names.get(p, f"p{int(p * 100)}")) for i, p in enumerate(probs)],
    )


def approx_distinct_units(panel: DataFrame, by: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Approximate distinct establishments per group with a mergeable HLL sketch.

    The sketch keeps exact coupons for small groups, so counts up to a few hundred are
    exact; larger counts carry a relative error of about 1 / sqrt(2 ** lg_k).
    """
    return panel.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("unit_id", lg_k)).alias("n_units"))
