"""Descriptive reports on the merged panel: totals, rankings, series, response and
timeliness. Each ``*_job`` reads the survey tables of ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.operators import aggregates as agg
from lodgepanel.operators import timeliness
from lodgepanel.operators.plausibility import implausible_lines
from lodgepanel.plans.panel import clean_panel, merged_panel
from lodgepanel.schema import MEASURES
from lodgepanel.sources.tables import read_table

# The span the survey covers.
SURVEY_FIRST_MONTH = dt.date(2018, 1, 1)
SURVEY_LAST_MONTH = dt.date(2020, 12, 1)


def country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourists, nights and rows per country."""
    return agg.country_totals(merged_panel(spark, data_dir))


def monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourists, nights and reporting establishments per month."""
    return agg.monthly_totals(merged_panel(spark, data_dir))


def mean_per_establishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tourists and nights per reporting establishment."""
    return agg.mean_per_establishment(merged_panel(spark, data_dir))


def top_countries(panel: DataFrame, k: int = 5, measures=MEASURES) -> DataFrame:
    """The ``k`` leading countries for each measure: measure, rank, country, total."""
    out = None
    for y in measures:
        part = agg.top_groups(panel, "country", y, k).select(
            F.lit(y).alias("measure"), F.col("rank").cast("int").alias("rank"), "country", "total"
        )
        out = part if out is None else out.unionByName(part)
    return out


def top_country_series(panel: DataFrame, y: str, k: int = 5) -> DataFrame:
    """Monthly totals of ``y`` for its ``k`` leading countries."""
    top = agg.top_groups(panel, "country", y, k)
    return agg.group_series(agg.keep_groups(panel, top, "country"), "country", y)


def top_country_series_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Monthly tourists of the five leading tourist countries."""
    return top_country_series(merged_panel(spark, data_dir), y)


def province_year_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourists and nights per province and year, with the province's tourist share."""
    return agg.province_year_totals(merged_panel(spark, data_dir))


def country_year_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights per country and year, ranked within each year, with the country name."""
    return agg.country_year_ranking(merged_panel(spark, data_dir), read_table(spark, data_dir, "countries"))


def year_over_year_job(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Monthly tourists per country against the same month a year earlier."""
    return agg.year_over_year(merged_panel(spark, data_dir), y)


def response_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit response rate and item non-response per survey month."""
    return timeliness.response_rates(
        spark,
        merged_panel(spark, data_dir),
        read_table(spark, data_dir, "establishments"),
        SURVEY_FIRST_MONTH,
        SURVEY_LAST_MONTH,
    )


def late_report_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms per month arriving after the deadline, and how late."""
    return timeliness.late_form_counts(timeliness.form_arrivals(clean_panel(spark, data_dir)))


def approx_units_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting establishments per province and month."""
    panel = merged_panel(spark, data_dir).withColumn("date", F.make_date(F.floor(F.col("period") / 100), F.col("period") % 100, F.lit(1)))
    return agg.approx_distinct_units(panel, ["province", "date"])


def approx_country_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of tourists and nights per report line, per country."""
    return agg.quantiles_by_group(merged_panel(spark, data_dir), "country", MEASURES)


def nonresponse_adjusted_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tourists and nights per province, scaled up to all open establishments."""
    register = read_table(spark, data_dir, "establishments")
    return timeliness.nonresponse_adjusted_totals(
        merged_panel(spark, data_dir), register, SURVEY_FIRST_MONTH, SURVEY_LAST_MONTH
    )


def flag_implausible_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel lines with fewer nights than tourists or more nights than beds allow."""
    return implausible_lines(merged_panel(spark, data_dir), read_table(spark, data_dir, "establishments"))
