"""Feature jobs: calendar columns, area and rolling means, lags, the per-measure feature
tables of the top countries, and the leak-free features used for imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import month_index, period_month, period_year, month_start, year_quarter
from lodgepanel.operators import aggregates as agg
from lodgepanel.operators import features as feat
from lodgepanel.operators import frames
from lodgepanel.operators.ingest import drop_repeated_loads
from lodgepanel.operators.prepare import assign_folds
from lodgepanel.plans.panel import merged_panel
from lodgepanel.schema import LAG_DEPTH, MEASURES, ROLLING_SIZES
from lodgepanel.sources.tables import read_table
from lodgepanel.workspace import sized_lookup, source_key, stage_table

# How each measure collapses its rolling means to one row per establishment-month.
COLLAPSE = {"tourists": "mean", "nights": "first"}
TOP_K = 5
# Cross-validation folds of the linear models.
FOLD_SEED = 2024
N_FOLDS = 10


def calendar_columns(reports: DataFrame) -> DataFrame:
    """Year, month, month start and year-quarter of every distinct report row, NULL for
    malformed periods (no trimming, no exception)."""
    rows = drop_repeated_loads(reports.select("row_id", "period"))
    y, m = period_year("period"), period_month("period")
    d = month_start(y, m)
    return rows.select("row_id", y.alias("year"), m.alias("month"), d.alias("date"), year_quarter(d).alias("quarter"))


def calendar_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of the raw extract."""
    return calendar_columns(read_table(spark, data_dir, "reports"))


def area_month_means_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Mean tourists per area code and month at each level."""
    return agg.area_month_means(merged_panel(spark, data_dir), y)


def area_means_full_path_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Mean tourists per month for areas named by their full code path."""
    return agg.area_means_full_path(merged_panel(spark, data_dir), y)


def quarter_means_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Mean tourists per calendar quarter."""
    return agg.quarter_means(merged_panel(spark, data_dir), y)


def rolling_row_means_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Row-based 3, 6, 9 and 12 row trailing means per municipality of every panel row."""
    rolled = feat.municipality_rolling(merged_panel(spark, data_dir), y)
    return rolled.select("row_id", *feat.MEAN_COLUMNS)


def collapse_rolling_mean_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Rolling means averaged to one row per establishment-month."""
    return feat.collapse_mean(feat.municipality_rolling(merged_panel(spark, data_dir), y))


def collapse_rolling_first_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Rolling means of the first row of each establishment-month."""
    return feat.collapse_first(feat.municipality_rolling(merged_panel(spark, data_dir), y))


def row_lags_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Previous 1 to 12 values of each (establishment, country) series, counted in rows."""
    panel = merged_panel(spark, data_dir).select("row_id", "unit_id", "country", "period", y)
    return feat.series_lags(panel, y).select("row_id", *feat.LAG_COLUMNS)


def calendar_rolling_means_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Trailing 3, 6, 9 and 12 calendar-month means per municipality of every panel row."""
    panel = merged_panel(spark, data_dir).withColumn("_mi", month_index("period"))
    means = frames.calendar_window_means(panel, y, ["municipality"], ROLLING_SIZES, "_mi")
    m = sized_lookup(means.withColumnRenamed("municipality", "_mun"))
    joined = panel.join(m, panel["municipality"].eqNullSafe(m["_mun"]) & (panel["_mi"] == m["_mi"]), "left")
    return joined.select("row_id", *feat.MEAN_COLUMNS)


def calendar_lags_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """The value 1 to 12 calendar months earlier for the same establishment and country."""
    panel = merged_panel(spark, data_dir).withColumn("_mi", month_index("period"))
    lags = frames.calendar_lag_values(panel, y, ["unit_id", "country"], LAG_DEPTH, "_mi")
    return panel.select("row_id", "unit_id", "country", "_mi").join(lags, ["unit_id", "country", "_mi"], "left").select(
        "row_id", *feat.LAG_COLUMNS
    )


def leak_free_features_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Area, quarter and rolling means that never use the row's own value or month."""
    return feat.leak_free_features(merged_panel(spark, data_dir), y)


def top_countries(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """measure, rank, country, total for the k leading countries of each measure."""
    from lodgepanel.plans.reports import top_countries as rank_countries

    return rank_countries(merged_panel(spark, data_dir), k)


def top_country_cut(spark: SparkSession, data_dir: str, y: str, k: int = TOP_K) -> DataFrame:
    """Every panel row of the k leading countries of ``y``, written once per application."""

    def build() -> DataFrame:
        panel = merged_panel(spark, data_dir)
        return agg.keep_groups(panel, agg.top_groups(panel, "country", y, k), "country")

    return stage_table(spark, ("cut", source_key(spark, data_dir), y, k), build)


def select_top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading five countries per measure; writes each measure's cut of the panel."""
    for y in MEASURES:
        top_country_cut(spark, data_dir, y)
    return top_countries(spark, data_dir)


def folded_features(spark: SparkSession, data_dir: str, y: str) -> DataFrame:
    """The feature table of measure ``y`` and ``fold``, the cross-validation fold of its
    labelled rows. Written once per application.

    It holds the top countries only and is laid out in one folder per country, so the
    per-country model jobs, which filter on ``country``, read only their own rows. Folds are
    stored with it because joining them to the finished table would shuffle all its columns.
    """

    def build() -> DataFrame:
        cut = top_country_cut(spark, data_dir, y)
        folds = assign_folds(cut.where(F.col(y).isNotNull()), N_FOLDS, FOLD_SEED, keep=["unit_id"]).drop("country")
        return feat.feature_table(cut, y, COLLAPSE[y], beside=folds)

    key = ("features", source_key(spark, data_dir), y)
    return stage_table(spark, key, build, partition_by=("country",)).select(*feature_columns(y), "fold")


def features(spark: SparkSession, data_dir: str, y: str) -> DataFrame:
    """The feature table of measure ``y``."""
    return folded_features(spark, data_dir, y).drop("fold")


def feature_columns(y: str) -> list[str]:
    """Column order of a feature table."""
    from lodgepanel.schema import PANEL_COLUMNS, other_measure

    panel = [c for c in PANEL_COLUMNS if c != other_measure(y)]
    return [
        *panel,
        "year",
        "month",
        "date",
        "quarter",
        *[f"{y}_mean_{lvl}" for lvl in ("municipality", "county", "province")],
        f"{y}_quarter_mean",
        *feat.MEAN_COLUMNS,
        *feat.LAG_COLUMNS,
    ]


def tourists_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourists feature table of the five leading tourist countries."""
    return features(spark, data_dir, "tourists")


def nights_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights feature table of the five leading nights countries."""
    return features(spark, data_dir, "nights")
