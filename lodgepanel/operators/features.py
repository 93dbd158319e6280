"""Feature columns for one measure: calendar, area and quarter means, rolling means
and their collapse to one value per establishment-month, and lags.

Area and quarter means are aggregated first and joined back. A quarter table has four
rows per calendar year and is always broadcast. The area tables have a row per area and
month, far fewer than the report lines but still growing with the survey's length, so
the three levels are stacked in one table, written once and broadcast only under a
checked row count (``workspace.written_lookup``); beyond that the joins shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import period_date, year_quarter
from lodgepanel.operators import frames
from lodgepanel.schema import AREA_LEVELS, LAG_DEPTH, ROLLING_SIZES, other_measure
from lodgepanel.workspace import written_lookup

MEAN_COLUMNS = tuple(f"mean_{k}m" for k in ROLLING_SIZES)
LAG_COLUMNS = tuple(f"lag_{i}" for i in range(1, LAG_DEPTH + 1))


def with_calendar(df: DataFrame, period: str = "period") -> DataFrame:
    """Adds year, month, date (first of the month) and quarter (e.g. 2019.3) of an int period."""
    return (
        df.withColumns(
            {
                "year": F.floor(F.col(period) / 100).cast("int"),
                "month": (F.col(period) % 100).cast("int"),
            }
        )
        .withColumn("date", period_date(period))
        .withColumn("quarter", year_quarter("date"))
    )


def _join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], values: dict[str, str], small: bool
) -> DataFrame:
    """Left join of an aggregate on ``keys`` (NULL matches NULL), adding ``values``
    (lookup column -> new name); the lookup is broadcast when ``small``."""
    lk = lookup.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[F.col(v).alias(n) for v, n in values.items()])
    if small:
        lk = F.broadcast(lk)
    cond = None
    for k in keys:
        e = df[k].eqNullSafe(lk[f"_l_{k}"])
        cond = e if cond is None else cond & e
    return df.join(lk, cond, "left").drop(*[f"_l_{k}" for k in keys])


def _area_lookups(src: DataFrame, levels: Sequence[str], time_key: str, aggs) -> tuple[dict[str, DataFrame], bool]:
    """Per-area aggregates of every level stacked in one table, written and size-checked
    once: for each level, its slice with columns (level, ``time_key``, aggregates), and
    whether the table may be broadcast."""
    stacked = None
    for level in levels:
        part = src.groupBy(F.col(level).alias("_code"), time_key).agg(*aggs).withColumn("_level", F.lit(level))
        stacked = part if stacked is None else stacked.unionByName(part)
    table, small = written_lookup(stacked)
    slices = {
        level: table.where(F.col("_level") == level).drop("_level").withColumnRenamed("_code", level) for level in levels
    }
    return slices, small


def attach_area_means(
    df: DataFrame, y: str, levels: Sequence[str] = AREA_LEVELS, source: DataFrame | None = None
) -> DataFrame:
    """Adds ``<y>_mean_<level>``: mean of ``y`` over rows sharing the level's code and date.

    The means are aggregated from ``source`` (default ``df``), which should be the
    cheapest plan holding the same rows, so the aggregation does not recompute ``df``.
    """
    src = df if source is None else source
    slices, small = _area_lookups(src, levels, "date", [F.avg(y).alias("_m")])
    out = df
    for level in levels:
        out = _join_lookup(out, slices[level], [level, "date"], {"_m": f"{y}_mean_{level}"}, small)
    return out


def attach_quarter_mean(df: DataFrame, y: str, source: DataFrame | None = None) -> DataFrame:
    """Adds ``<y>_quarter_mean``: mean of ``y`` over rows sharing the quarter."""
    src = df if source is None else source
    means = src.groupBy("quarter").agg(F.avg(y).alias("_m"))
    return _join_lookup(df, means, ["quarter"], {"_m": f"{y}_quarter_mean"}, small=True)


def municipality_rolling(df: DataFrame, y: str, sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """Row-based trailing means per municipality: row_id, unit_id, period, municipality, mean_km."""
    slim = df.select("row_id", "unit_id", "period", "municipality", y)
    return frames.rolling_row_means(slim, y, ["municipality"], sizes).drop(y)


def collapse_mean(rolled: DataFrame, cols: Sequence[str] = MEAN_COLUMNS) -> DataFrame:
    """One row per (unit_id, period): the mean of each column's non-NULL values."""
    return rolled.groupBy("unit_id", "period").agg(*[F.avg(c).alias(c) for c in cols])


def collapse_first(rolled: DataFrame, cols: Sequence[str] = MEAN_COLUMNS) -> DataFrame:
    """One row per (unit_id, period): the values of its first row by municipality (NULLs
    last), then row_id, even when they are NULL. An aggregate of ordered structs, so it
    combines map-side like any other aggregate."""
    first = F.min(
        F.struct(
            F.col("municipality").isNull().alias("_mnull"),
            F.col("municipality").alias("_m"),
            F.col("row_id").alias("_r"),
            *[F.col(c) for c in cols],
        )
    ).alias("_first")
    return rolled.groupBy("unit_id", "period").agg(first).select(
        "unit_id", "period", *[F.col(f"_first.{c}").alias(c) for c in cols]
    )


def attach_by_unit(df: DataFrame, others: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left joins of ``df`` with tables that have at most one row per unit_id and a further key.

    All rows meet in one shuffle by establishment. Those of an establishment share most values,
    so they compress well, and windows over it need no other shuffle.
    """
    rows = df.withColumn("_own", F.lit(True))
    found = {}
    for i, (other, key) in enumerate(others):
        values = [c for c in other.columns if c not in ("unit_id", key)]
        rows = rows.unionByName(other.select("unit_id", key, F.struct(*values).alias(f"_o{i}")), allowMissingColumns=True)
        found[f"_o{i}"] = F.max(f"_o{i}").over(Window.partitionBy("unit_id", key))
    return rows.repartition("unit_id").withColumns(found).where("_own").select(*df.columns, *[f"{c}.*" for c in found])


def attach_rolling(df: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Left join of collapsed rolling means on (unit_id, period): every country of an
    establishment-month gets the same values."""
    return attach_by_unit(df, [(collapsed.dropna(subset=["unit_id", "period"]), "period")])


def series_lags(df: DataFrame, y: str, n: int = LAG_DEPTH) -> DataFrame:
    """Adds ``lag_1 .. lag_<n>`` over each (unit_id, country) series, counted in rows."""
    return frames.row_lags(df, y, ["unit_id", "country"], n)


def feature_table(cut: DataFrame, y: str, collapse: str, beside: DataFrame | None = None) -> DataFrame:
    """The feature table of measure ``y`` for a top-country cut of the panel.

    ``collapse`` is 'mean' (tourists script) or 'first' (nights script). Means include
    the row's own value and its month, as in the original study. ``beside`` has further
    columns per unit_id and row_id, which are added while rows are still narrow.
    """
    lines = cut.drop(other_measure(y))
    rolled = municipality_rolling(lines, y)
    collapsed = collapse_mean(rolled) if collapse == "mean" else collapse_first(rolled)
    # Columns that need no shuffle come last, so that shuffled rows stay small.
    others = [(collapsed.dropna(subset=["unit_id", "period"]), "period")]
    if beside is not None:
        others.append((beside, "row_id"))
    out = with_calendar(series_lags(attach_by_unit(lines, others), y))
    base = with_calendar(lines)
    out = attach_area_means(out, y, source=base)
    out = attach_quarter_mean(out, y, source=base)
    return out


def leak_free_lookup(panel: DataFrame, y: str, sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """What ``attach_leak_free`` needs to know of all rows: sums and counts of ``y`` per area and
    month and per quarter, and per municipality and month the means over earlier months."""
    base = with_calendar(panel)
    sums = [F.sum(F.col(y).cast("double")).alias("_s"), F.count(y).alias("_c")]
    table = base.groupBy("quarter").agg(*sums).withColumn("_level", F.lit("quarter"))
    for level in AREA_LEVELS:
        part = base.groupBy(F.col(level).alias("_code"), "period").agg(*sums).withColumn("_level", F.lit(level))
        table = table.unionByName(part, allowMissingColumns=True)
    rolled = frames.means_before_month(panel, y, ["municipality"], sizes).withColumnRenamed("municipality", "_code")
    return table.unionByName(rolled.withColumn("_level", F.lit("rolling")), allowMissingColumns=True)


def attach_leak_free(
    df: DataFrame, y: str, lookup: DataFrame, small: bool, names: dict[str, str], sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Adds means that do not depend on the row's own ``y``: leave-one-out area and quarter means
    over the same period, and rolling means over earlier months only.

    ``df`` has calendar columns, ``lookup`` comes from ``leak_free_lookup`` and is broadcast when
    ``small``, so that no row is shuffled. ``names`` renames area and quarter means.
    """
    own_v = F.coalesce(F.col(y).cast("double"), F.lit(0.0))
    own_n = F.when(F.col(y).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    out = df
    for level in (*AREA_LEVELS, "quarter"):
        keys, name = (["quarter"], "quarter_mean") if level == "quarter" else ([level, "period"], f"mean_{level}")
        table = lookup.where(F.col("_level") == level)
        table = table if level == "quarter" else table.withColumnRenamed("_code", level)
        out = _join_lookup(out, table, keys, {"_s": "_s", "_c": "_c"}, small or level == "quarter")
        s, c = F.col("_s") - own_v, F.col("_c") - own_n
        out = out.withColumn(names.get(name, name), F.when(c > 0, s / c)).drop("_s", "_c")
    rolled = lookup.where(F.col("_level") == "rolling").withColumnRenamed("_code", "municipality")
    return _join_lookup(out, rolled, ["municipality", "period"], {f"mean_{k}m": f"mean_{k}m" for k in sizes}, small)


def leak_free_features(panel: DataFrame, y: str, sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """The means of ``attach_leak_free`` for every row of ``panel``.

    Columns: row_id, mean_municipality, mean_county, mean_province, quarter_mean, mean_km.
    """
    out = attach_leak_free(with_calendar(panel), y, *written_lookup(leak_free_lookup(panel, y, sizes)), {}, sizes)
    return out.select("row_id", *[f"mean_{lvl}" for lvl in AREA_LEVELS], "quarter_mean", *[f"mean_{k}m" for k in sizes])
