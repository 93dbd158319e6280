"""Hand-computed cases on a nine-row panel and other small inputs built here.

The nine rows cover ties, a NULL municipality, a month gap, an all-NULL group and the
ways rolling means are collapsed to one row per establishment-month.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import month_start, period_month, period_year
from lodgepanel.operators import aggregates, features, frames, prepare, quantiles

NINE = [
    (1, 1, 201801, 276, 2, 21, 211, 10, 20),
    (2, 1, 201801, 804, 2, 21, 211, 2, 30),
    (3, 2, 201801, 276, 2, 21, 211, 6, 12),
    (4, 1, 201802, 276, 2, 21, 211, 4, 10),
    (5, 1, 201802, 804, 2, 21, 211, 8, 50),
    (6, 2, 201802, 276, 2, 21, 211, None, 6),
    (7, 1, 201804, 276, 2, 21, 211, 12, 16),
    (8, 3, 201801, 826, 2, 22, None, 3, None),
    (9, 4, 201801, 826, 2, 22, None, 7, None),
]
NINE_SCHEMA = (
    "row_id long, unit_id long, period int, country int, province int, county int, municipality int, "
    "tourists long, nights long"
)


@pytest.fixture(scope="module")
def nine(spark):
    return spark.createDataFrame(NINE, NINE_SCHEMA)


def by_row(df, col):
    return [r[col] for r in df.orderBy("row_id").collect()]


def test_totals_skip_nulls_and_all_null_group_is_zero(nine):
    t = {r["country"]: r["total"] for r in aggregates.group_totals(nine, "country", "tourists").collect()}
    n = {r["country"]: r["total"] for r in aggregates.group_totals(nine, "country", "nights").collect()}
    assert t == {276: 32, 804: 10, 826: 10}
    assert n == {804: 80, 276: 64, 826: 0}


def test_top_groups_tie_goes_to_lower_key_and_keeps_null_measure_rows(nine):
    top = aggregates.top_groups(nine, "country", "tourists", 2)
    assert [(r["rank"], r["country"]) for r in top.orderBy("rank").collect()] == [(1, 276), (2, 804)]
    kept = aggregates.keep_groups(nine, top, "country")
    assert sorted(r["row_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_area_means_match_null_codes(nine):
    df = features.with_calendar(nine)
    out = features.attach_area_means(df, "tourists", ["municipality"])
    assert by_row(out, "tourists_mean_municipality") == [6, 6, 6, 6, 6, 6, 12, 5, 5]


def test_quarter_is_a_number(nine):
    q = {r["quarter"]: r["mean"] for r in aggregates.quarter_means(nine, "tourists").collect()}
    assert q.keys() == {2018.1, 2018.2}
    assert math.isclose(q[2018.1], 40 / 7) and q[2018.2] == 12


def test_rolling_rows_short_and_null_frames(nine):
    out = frames.rolling_row_means(nine, "tourists", ["municipality"], [3])
    assert by_row(out, "mean_3m") == [None, None, 6, 4, 6, None, None, None, None]


def test_rolling_rows_split_blocks_agree(nine):
    plain = frames.rolling_row_means(nine, "tourists", ["municipality"], [3])
    split = frames.rolling_row_means(nine, "tourists", ["municipality"], [3], block_rows=1)
    assert by_row(plain, "mean_3m") == by_row(split, "mean_3m")


def test_collapse_by_mean_and_by_first_row(nine):
    rolled = frames.rolling_row_means(nine.select("row_id", "unit_id", "period", "municipality", "tourists"),
                                      "tourists", ["municipality"], [3])
    mean = features.collapse_mean(rolled, ["mean_3m"]).where("unit_id = 1 AND period = 201802").first()
    first = features.collapse_first(rolled, ["mean_3m"]).where("unit_id = 1 AND period = 201802").first()
    assert mean["mean_3m"] == 5
    assert first["mean_3m"] == 4


def test_row_lags_reach_across_month_gaps(nine):
    out = frames.row_lags(nine, "tourists", ["unit_id", "country"], 2)
    assert by_row(out, "lag_1") == [None, None, None, 10, 2, 6, 4, None, None]
    assert by_row(out, "lag_2") == [None, None, None, None, None, None, 10, None, None]


def test_group_median_interpolates(nine):
    q = quantiles.exact_quantiles(nine, ["country"], "tourists", [0.5])
    med = {r["country"]: r["q0"] for r in q.collect()}
    assert med[276] == 8
    assert med[804] == 5


def test_period_parsing_never_raises(spark):
    df = spark.createDataFrame([("201802",), ("201813",), ("20x",), (None,), (" 201805",)], "period string")
    y, m = period_year("period"), period_month("period")
    got = [r["d"] for r in df.select(month_start(y, m).alias("d")).collect()]
    assert got == [dt.date(2018, 2, 1), None, None, None, None]


def _xy(spark):
    rows = [(1, float(x), float(y)) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))]
    return spark.createDataFrame(rows, "country int, x double, y double")


def test_holdout_sizes_and_repeatability(spark):
    rows = [(i, 1) for i in range(5)] + [(100 + i, 2) for i in range(10)] + [(200 + i, 3) for i in range(11)]
    df = spark.createDataFrame(rows, "row_id long, country int")
    split = prepare.holdout_split(df, 0.3, 42)
    held = {r["country"]: r["n"] for r in split.where("is_test").groupBy("country").agg(F.count("*").alias("n")).collect()}
    assert held == {1: 2, 2: 3, 3: 4}
    again = prepare.holdout_split(df.repartition(7), 0.3, 42)
    assert sorted(split.where("is_test").select("row_id").collect()) == sorted(again.where("is_test").select("row_id").collect())


def test_folds_are_balanced(spark):
    df = spark.createDataFrame([(i, 1 + i % 2) for i in range(123)], "row_id long, country int")
    sizes = prepare.assign_folds(df, 10, 5).groupBy("country", "fold").count().collect()
    for c in (1, 2):
        counts = [r["count"] for r in sizes if r["country"] == c]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1


def test_lookup_over_the_row_limit_is_joined_without_broadcast(spark):
    from lodgepanel.workspace import written_lookup

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    table, small = written_lookup(rows, max_rows=2)
    assert not small and table.count() == 3
    _, small = written_lookup(rows, max_rows=3)
    assert small
    big = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "k int")
    joined = big.join(table.withColumnRenamed("k", "_k"), big["k"].eqNullSafe(F.col("_k")), "left")
    got = sorted((r["k"] if r["k"] is not None else -1, r["v"]) for r in joined.collect())
    assert got == [(-1, "n"), (1, "a"), (2, "b"), (2, "b"), (5, None)]


def test_revision_latency_by_hand(spark):
    from lodgepanel.operators import revisions

    ts = dt.datetime
    panel = spark.createDataFrame(
        [
            (1, 1, 201901, ts(2019, 2, 5)),
            (2, 1, 201901, ts(2019, 2, 7)),
            (3, 1, 201902, ts(2019, 3, 1)),
        ],
        "row_id long, unit_id long, period int, received_at timestamp",
    )
    revs = spark.createDataFrame(
        [
            (1, 1, "201901", 40, "U", 5, 9, ts(2019, 2, 15)),
            (1, 1, "201901", 40, "U", 5, 9, ts(2019, 2, 15)),  # the same correction loaded twice
            (2, 1, "201901", 40, " d ", None, None, ts(2019, 2, 4, 12)),  # before the form arrived
            (3, 2, "201901", 40, "U", 1, 1, ts(2019, 2, 20)),  # its form never arrived
            (4, 1, "201901", 40, "X", 1, 1, ts(2019, 2, 21)),  # not a valid operation
            (5, 1, "201902", 40, "U", 2, 2, ts(2019, 3, 31)),
        ],
        "revision_id long, unit_id long, period string, country int, op string, tourists long, nights long, "
        "received_at timestamp",
    )
    got = {r["date"]: r for r in revisions.revision_latency(panel, revs).collect()}
    jan, feb = got[dt.date(2019, 1, 1)], got[dt.date(2019, 2, 1)]
    assert (jan["n_corrections"], jan["n_unmatched"]) == (3, 1)
    assert math.isclose(jan["mean_days"], 4.75) and math.isclose(jan["median_days"], 4.75)
    assert math.isclose(jan["p90_days"], 8.95) and math.isclose(jan["max_days"], 10.0)
    assert (feb["n_corrections"], feb["n_unmatched"]) == (1, 0)
    assert feb["median_days"] == feb["max_days"] == 30.0


def test_period_with_a_line_feed_is_malformed(spark):
    from lodgepanel.functions.calendar import is_six_digits

    periods = spark.createDataFrame([("201905",), ("201905\n",), ("\n201905",), (None,)], "period string")
    assert [row[0] for row in periods.select(is_six_digits("period")).collect()] == [True, False, False, False]


def test_one_dominant_municipality_month_is_cut_into_bounded_blocks(spark):
    rows = [(i, i % 40, 201801 if i < 900 else 201802, 211, i * i % 97) for i in range(1000)]
    panel = spark.createDataFrame(rows, "row_id long, unit_id long, period int, municipality int, tourists long")
    placed, _ = frames.block_tails(panel, ["municipality"], "period", "row_id", "tourists", 3, block_rows=100)
    blocks = [r["count"] for r in placed.groupBy("municipality", "period", "_blk").count().collect()]
    assert len(blocks) == 10 and max(blocks) == 100
    for means in (frames.rolling_row_means, frames.prior_month_means):
        cut, whole = (by_row(means(panel, "tourists", ["municipality"], [3], block_rows=n), "mean_3m") for n in (100, 1000))
        assert cut == whole and any(v is not None for v in cut)


def test_leak_free_means_are_looked_up_without_shuffling_rows(spark):
    rows = [(i, 201800 + 1 + i * i % 7, None if i % 11 == 0 else i % 3, i % 2, 1, None if i % 13 == 0 else i * i % 97) for i in range(300)]
    panel = spark.createDataFrame(rows, "row_id long, period int, municipality int, county int, province int, tourists long")
    found = features.leak_free_features(panel, "tourists")
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    windows = frames.prior_month_means(panel, "tourists", ["municipality"], [3, 6, 9, 12])
    for column in features.MEAN_COLUMNS:
        assert by_row(found, column) == by_row(windows, column) and any(v is not None for v in by_row(found, column))
    row, means = rows[50], {r["row_id"]: r for r in found.collect()}
    others = [r[5] for r in rows if r[0] != 50 and r[1] == row[1] and r[3] == row[3] and r[5] is not None]
    assert math.isclose(means[50]["mean_county"], sum(others) / len(others))


def test_lags_take_one_shuffle(nine):
    plan = frames.row_lags(nine, "tourists", ["unit_id", "country"], 12)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_gates_and_profile_of_small_countries(spark):
    rows = [(i, 1, float(i % 3), 4.0, i) for i in range(6)] + [(10 + i, 2, None, 1.0, 7) for i in range(6)]
    rows += [(20, 3, 1.0, 1.0, 1), (21, 3, 2.0, None, None)]
    df = spark.createDataFrame(rows, "row_id long, country int, a double, b double, tourists long")
    varying = prepare.varying_predictors(df, "tourists")
    assert {tuple(r) for r in varying.collect()} == {(1, "a")}
    profile = prepare.country_profile(df, "tourists")
    assert {tuple(r) for r in profile.collect()} == {(1, 6, 6, 6, 6), (2, 6, 6, 0, 1), (3, 2, 1, 1, 1)}
    gate = {r["country"]: r["reason"] for r in prepare.linear_gate(profile, varying).collect()}
    assert gate == {1: None, 2: "constant_target", 3: "too_few_rows"}
    assert {r["reason"] for r in prepare.tree_gate(df, "tourists").collect()} == {"too_few_labelled"}


def test_medians_of_large_and_small_groups_agree(spark):
    df = spark.range(2001).select(F.lit(1).alias("g"), ((F.col("id") * 37) % 2003).cast("double").alias("v"))
    small, large = (quantiles.exact_quantiles(df, ["g"], "v", [0.25, 0.5], small_group=n).first() for n in (5000, 10))
    assert tuple(small) == tuple(large)


def test_neighbouring_rows_are_deduplicated_in_one_place(spark):
    from lodgepanel.operators.ingest import drop_repeated_loads

    rows = spark.range(20000).select(F.col("id").alias("row_id"), F.lit("201801").alias("period"))
    placed = drop_repeated_loads(rows.union(rows.limit(50))).select("row_id", F.spark_partition_id().alias("p"))
    assert placed.count() == 20000
    assert placed.groupBy(F.shiftright("row_id", 12)).agg(F.count_distinct("p").alias("n")).where("n > 1").count() == 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_around_medians_never_sort_rows(spark):
    bracket = F.struct(F.lit(3).alias("n"), F.lit(1.0).alias("lo"), F.lit(2.0).alias("hi")).alias("_v")
    held = spark.range(4).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("v"), bracket)
    counts = quantiles.bracket_counts(held, "g", ["v"])
    assert "SortAggregate" not in plan_of(counts)
    assert tuple(counts.first()["#v"]) == (1, 1, 1)


def test_rolling_means_shuffle_rows_by_block_only(spark):
    schema = "row_id long, unit_id long, period int, municipality int, tourists long"
    panel = spark.createDataFrame([(i, i % 4, 201801 + i // 20, None if i % 3 else 7, i) for i in range(60)], schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(frames.rolling_row_means(panel, "tourists", ["municipality"], [3]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Rows, tails, series of tails and carried values; the frames are joined where they are.
    assert plan.count("Exchange hashpartitioning") == 4


def test_corrections_join_no_report_rows(spark):
    from lodgepanel import schema
    from lodgepanel.operators import revisions

    tables = [spark.createDataFrame([], s) for s in (schema.PANEL_SCHEMA, schema.REVISIONS_SCHEMA, schema.ESTABLISHMENTS_SCHEMA)]
    plan = revisions.apply_revisions(*tables)._jdf.queryExecution().analyzed().toString()
    assert "Join LeftAnti" not in plan and plan.count("Join") == 2


def test_repeated_loads_count_once_beside_their_corrections(spark):
    from lodgepanel.operators import revisions as revisions_of_panel

    reports = spark.range(4).selectExpr(
        "id div 2 as row_id", "7L as unit_id", "201801 as period", "276 as country", "1 as unit_type", "1 as province",
        "1 as county", "1 as municipality", "10 as beds", "5L as tourists", "9L as nights", "timestamp'2018-02-01' as received_at",
    )
    revisions = spark.createDataFrame([], "revision_id long, unit_id long, period string, country int, op string, tourists long, nights long, received_at timestamp")
    merged = revisions_of_panel.apply_revisions(reports, revisions, reports.drop("row_id").limit(1))
    assert sorted(r.row_id for r in merged.collect()) == [0, 1]


def test_approximate_medians_never_unpivot_rows(spark):
    df = spark.range(101).selectExpr("1 as country", "id as a", "if(id < 3, id * 1.0, null) as b", "cast(null as double) as c")
    found = quantiles.approx_medians(df, "country", ["a", "b", "c"])
    assert {r.variable: r.median for r in found.collect()} == {"a": 50.0, "b": 1.0, "c": None}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Aggregate")


def test_columns_of_an_establishment_are_attached_in_one_shuffle(spark):
    lines = spark.range(6).selectExpr("id as row_id", "id div 3 as unit_id", "cast(id % 3 as int) as period", "1 as country", "id as y")
    months = lines.where("period = 1").selectExpr("unit_id", "period", "y * 10 as mean")
    folds = lines.where("row_id > 0").selectExpr("unit_id", "row_id", "row_id + 1 as fold")
    got = frames.row_lags(features.attach_by_unit(lines, [(months, "period"), (folds, "row_id")]), "y", ["unit_id", "country"], 1)
    rows = sorted(tuple(r) for r in got.select("row_id", "mean", "fold", "lag_1").collect())
    assert rows == [(0, None, None, None), (1, 10, 2, 0), (2, None, 3, 1), (3, None, 4, None), (4, 40, 5, 3), (5, None, 6, 4)]
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "Join" not in plan
