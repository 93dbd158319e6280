"""Row-ordered trailing frames that stay balanced when one group is very large.

A window partitioned by a whole series (a municipality, an establishment and country)
sorts that series in one task, and a big municipality can hold a large share of all
rows. Here each series is cut into blocks, one per month and range of ``row_id``, so that a
block holds at most ``BLOCK_ROWS`` rows however many one month has. Windows run per block. The few rows a block needs from
earlier blocks (at most ``depth`` of them) come from a small table of block tails: per
block, its last ``depth`` values. A window over that table, one row per block, assembles
the carry-in of every block.

``with_history`` returns every row with ``prev_1 .. prev_depth``: the values of the
previous rows of its series in (order, tie) order, NULL where there is no such row. Row
counts, not months, define "previous", so a month with many rows spans several frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the row_id range of a block. As row ids are distinct, also its largest number of rows.
BLOCK_ROWS = 1_000_000


def _with_block_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``_k0``, ``_k1``, ... with the values of ``keys``, numbers or text, free of NULLs, and
    ``_nulls``, which tells where a NULL was. So a window and a join can share one shuffle."""
    nulls = sum((F.when(F.col(k).isNull(), 1 << i).otherwise(0) for i, k in enumerate(keys)), F.lit(0))
    filled = {f"_k{i}": F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)) for i, k in enumerate(keys)}
    return df.withColumns({**filled, "_nulls": nulls})


def _block_keys(by: Sequence[str]) -> list[str]:
    """The columns that name a block: those of ``_with_block_keys`` for series and month, ``_blk``."""
    return [*[f"_k{i}" for i in range(len(by) + 1)], "_nulls", "_blk"]


def block_tails(
    df: DataFrame, by: Sequence[str], order: str, tie: str, value: str, depth: int, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Rows with their position in the block, and per-block carry-in of earlier values.

    Returns ``(rows, carry)``. ``rows`` adds ``_blk`` (sub-block number), the other columns of
    ``_block_keys``, ``_rn`` (1-based position in the block) and ``_b1 .. _b<depth>`` (previous
    values inside the block). ``carry`` has one row per block: ``_block_keys`` and ``_carry``, an
    array of exactly ``depth`` values, oldest first, NULL-padded in front.
    """
    by = list(by)
    rows = _with_block_keys(df.withColumn("_blk", F.floor(F.col(tie) / block_rows)), [*by, order])
    block = _block_keys(by)
    w = Window.partitionBy(*block).orderBy(tie)
    rows = rows.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_cnt": F.count(F.lit(1)).over(Window.partitionBy(*block)),
            **{f"_b{j}": F.lag(value, j).over(w) for j in range(1, depth + 1)},
        }
    )
    # Tails keep all columns, so that they come from the same shuffle as the rows.
    item = F.struct(F.col(order).alias("o"), F.col("_blk").alias("b"), F.col(tie).alias("t"), F.col(value).alias("v"), F.struct(*df.columns).alias("row"))
    tails = rows.where(F.col("_rn") > F.col("_cnt") - depth).groupBy(*block).agg(F.collect_list(item).alias("_tail"))
    series = [*block[: len(by)], F.col("_nulls").bitwiseAND(F.lit((1 << len(by)) - 1))]
    in_order = [F.col("_nulls").bitwiseAND(F.lit(1 << len(by))).desc(), F.col(f"_k{len(by)}"), F.col("_blk")]
    wb = Window.partitionBy(*series).orderBy(*in_order).rowsBetween(-depth, -1)
    nothing = F.lit(None).cast(tails.schema["_tail"].dataType.elementType)
    before = F.sort_array(F.flatten(F.collect_list("_tail").over(wb)))
    padded = F.concat(F.array_repeat(nothing, depth), before)
    carry = tails.select(
        *block, F.transform(F.slice(padded, -depth, depth), lambda s: s["v"]).alias("_carry")
    )
    return rows.drop("_cnt"), carry


def with_history(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    depth: int,
    order: str = "period",
    tie: str = "row_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Adds ``prev_1 .. prev_<depth>``: the values of the previous rows of the series.

    ``by`` names the series (NULL keys form one series), rows are ordered by ``order``
    then ``tie``, a distinct whole number. Each range of ``block_rows`` of its values in a
    month of a series is a block of its own.
    """
    by = list(by)
    rows, carry = block_tails(df, by, order, tie, value, depth, block_rows)
    joined = rows.join(carry, _block_keys(by), "left")
    rn = F.col("_rn")
    prev = {}
    for j in range(1, depth + 1):
        from_carry = F.try_element_at(F.col("_carry"), (F.lit(depth - j) + rn).cast("int"))
        prev[f"prev_{j}"] = F.when(F.lit(j) < rn, F.col(f"_b{j}")).otherwise(from_carry)
    out = joined.withColumns(prev)
    return out.drop(*_block_keys(by), "_rn", "_carry", *[f"_b{j}" for j in range(1, depth + 1)])


def trailing_mean(current: Column, previous: Sequence[Column]) -> Column:
    """Mean of the current value and the given previous ones; NULL if any is NULL."""
    items = [current, *previous]
    any_null = F.lit(False)
    s = F.lit(0.0)
    for it in items:
        any_null = any_null | it.isNull()
        s = s + it.cast("double")
    return F.when(~any_null, s / F.lit(float(len(items))))


def rolling_row_means(df: DataFrame, y: str, by: Sequence[str], sizes: Sequence[int], **kw) -> DataFrame:
    """Adds ``mean_<k>m``: the mean of ``y`` over the row and its k-1 predecessors in its
    series; NULL when fewer than k rows exist or any of them holds a NULL."""
    depth = max(sizes) - 1
    hist = with_history(df, by, y, depth, **kw)
    means = {f"mean_{k}m": trailing_mean(F.col(y), [F.col(f"prev_{j}") for j in range(1, k)]) for k in sizes}
    return hist.withColumns(means).drop(*[f"prev_{j}" for j in range(1, depth + 1)])


def row_lags(
    df: DataFrame, y: str, by: Sequence[str], n: int, order: str = "period", tie: str = "row_id"
) -> DataFrame:
    """Adds ``lag_1 .. lag_<n>``: ``y`` of the i-th previous row of the series.

    Meant for series with few rows a month, such as one establishment's guests from one
    country: each series is sorted in one task, after a single shuffle.
    """
    w = Window.partitionBy(*by).orderBy(order, tie)
    return df.withColumns({f"lag_{i}": F.lag(y, i).over(w) for i in range(1, n + 1)})


def prior_month_means(
    df: DataFrame,
    y: str,
    by: Sequence[str],
    sizes: Sequence[int],
    order: str = "period",
    tie: str = "row_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Adds ``mean_<k>m`` over the last k rows of the series that lie in earlier months
    than the row; NULL if fewer than k exist or one is NULL. Never uses the row's month."""
    depth = max(sizes)
    by = list(by)
    rows, carry = block_tails(df, by, order, tie, y, depth, block_rows)
    # What the first block of a month gets from before is all from earlier months.
    month = Window.partitionBy(*_block_keys(by)[:-1]).orderBy("_blk")
    carry = carry.withColumn("_carry", F.first("_carry").over(month))
    joined = rows.join(carry, _block_keys(by), "left")
    means = {}
    for k in sizes:
        items = [F.try_element_at(F.col("_carry"), F.lit(depth - j)) for j in range(k)]
        means[f"mean_{k}m"] = trailing_mean(items[0], items[1:])
    out = joined.withColumns(means)
    return out.drop(*_block_keys(by), "_rn", "_carry", *[f"_b{j}" for j in range(1, depth + 1)])


def means_before_month(
    df: DataFrame, y: str, by: Sequence[str], sizes: Sequence[int], order: str = "period", tie: str = "row_id"
) -> DataFrame:
    """Per (series, month): ``mean_<k>m`` over the last k rows of the series that lie in earlier
    months; NULL if fewer than k exist or one is NULL. Never uses the month itself.

    At most ``max(sizes)`` rows of a month matter, so no more are shuffled by any task. Returns
    ``by``, ``order`` and ``mean_<k>m``.
    """
    by, depth = list(by), max(sizes)
    latest = F.row_number().over(Window.partitionBy(*by, order).orderBy(F.desc(tie)))
    last = df.select(*by, order, tie, y).withColumn("_rn", latest).where(F.col("_rn") <= depth)
    months = last.groupBy(*by, order).agg(F.sort_array(F.collect_list(F.struct(tie, F.col(y).alias("v")))).alias("_tail"))
    # Every month has a row, so the last ``depth`` rows lie in no more months than that.
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(-depth, -1)
    joined = months.withColumn("_before", F.flatten(F.collect_list("_tail").over(before)))
    items = [F.try_element_at("_before", F.lit(-j))["v"] for j in range(1, depth + 1)]
    return joined.select(*by, order, *[trailing_mean(items[0], items[1:k]).alias(f"mean_{k}m") for k in sizes])


def calendar_window_means(df: DataFrame, y: str, by: Sequence[str], sizes: Sequence[int], month: str) -> DataFrame:
    """Per (series, month): mean of non-NULL ``y`` over the k calendar months ending with
    the month, every row of those months included; NULL if there is no value.

    ``month`` is an int month index column. The window runs over the (series, month)
    aggregate, not over rows. Returns ``by``, ``month`` and ``mean_<k>m``.
    """
    by = list(by)
    per = df.groupBy(*by, month).agg(F.sum(F.col(y).cast("double")).alias("_s"), F.count(y).alias("_c"))
    out = {}
    for k in sizes:
        w = Window.partitionBy(*by).orderBy(month).rangeBetween(-(k - 1), 0)
        s, c = F.sum("_s").over(w), F.sum("_c").over(w)
        out[f"mean_{k}m"] = F.when(c > 0, s / c)
    return per.withColumns(out).drop("_s", "_c")


def calendar_lag_values(df: DataFrame, y: str, by: Sequence[str], n: int, month: str, tie: str = "row_id") -> DataFrame:
    """Per (series, month): ``lag_i`` = ``y`` of the series row exactly i months earlier,
    taking the row with the highest ``tie`` when a month has several. Returns ``by``,
    ``month`` and ``lag_1 .. lag_<n>``."""
    by = list(by)
    last = df.groupBy(*by, month).agg(F.max(F.struct(F.col(tie).alias("t"), F.col(y).alias("v"))).alias("_last"))
    last = last.withColumn("_v", F.col("_last.v")).drop("_last")
    lags = {}
    for i in range(1, n + 1):
        w = Window.partitionBy(*by).orderBy(month).rangeBetween(-i, -i)
        lags[f"lag_{i}"] = F.first("_v").over(w)
    return last.withColumns(lags).drop("_v")


__all__ = [
    "block_tails",
    "calendar_lag_values",
    "calendar_window_means",
    "means_before_month",
    "prior_month_means",
    "rolling_row_means",
    "row_lags",
    "trailing_mean",
    "with_history",
]
