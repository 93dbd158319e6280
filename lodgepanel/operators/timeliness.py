"""Response and timeliness indicators of the monthly survey."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import month_end_instant, period_date, report_deadline


def form_arrivals(panel: DataFrame) -> DataFrame:
    """One row per form, a distinct (unit_id, period), with its earliest ``received_at``."""
    return panel.groupBy("unit_id", "period").agg(F.min("received_at").alias("arrival"))


def late_form_counts(forms: DataFrame, grace_days: int = 10) -> DataFrame:
    """Per month: forms, forms at or after the deadline, the longest delay in whole days
    past the deadline (0 if none is late) and forms that arrived before the month ended.

    ``forms`` has ``period`` (int) and ``arrival``.
    """
    dated = forms.withColumn("date", period_date("period"))
    deadline = report_deadline("date", grace_days)
    late = F.col("arrival") >= deadline
    delay_days = F.floor((F.unix_micros("arrival") - F.unix_micros(deadline)) / F.lit(86_400_000_000))
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, delay_days)), F.lit(0)).cast("int").alias("max_delay_days"),
        F.count_if(F.col("arrival") < month_end_instant("date")).alias("n_early"),
    )


def expected_units(
    establishments: DataFrame, first_month: dt.date, last_month: dt.date, keep: Sequence[str] = ()
) -> DataFrame:
    """(unit_id, date), and the columns ``keep`` of the register, for every month an establishment is registered, not closed and open.

    Each establishment expands to the months of its own registration span, so the plan is
    a generator over the register, not a join with a calendar.
    """
    lo = F.greatest(F.trunc("registered_on", "month"), F.lit(first_month))
    hi = F.least(F.coalesce(F.trunc("closed_on", "month"), F.lit(last_month)), F.lit(last_month))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return (
        establishments.select("unit_id", *keep, "open_months", F.explode(months).alias("date"))
        .where(F.col("open_months").isNull() | F.array_contains("open_months", F.month("date")))
        .select("unit_id", *keep, "date")
    )


def month_list(spark, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per month from ``first_month`` to ``last_month``, column ``date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("date")
    )


def response_rates(
    spark, panel: DataFrame, establishments: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Per month: expected and reporting establishments, the unit response rate and the
    share of panel lines missing each measure."""
    expected = expected_units(establishments, first_month, last_month)
    dated = panel.select("unit_id", period_date("period").alias("date"), "tourists", "nights")
    reporting = expected.join(dated.select("unit_id", "date").distinct(), ["unit_id", "date"], "left_semi")
    n_expected = expected.groupBy("date").agg(F.count(F.lit(1)).alias("n_expected"))
    n_reporting = reporting.groupBy("date").agg(F.count(F.lit(1)).alias("n_reporting"))
    lines = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("tourists").isNull()).alias("_mt"),
        F.count_if(F.col("nights").isNull()).alias("_mn"),
    )
    months = month_list(spark, first_month, last_month)
    out = months.join(n_expected, "date", "left").join(n_reporting, "date", "left").join(lines, "date", "left")
    n_exp = F.coalesce(F.col("n_expected"), F.lit(0))
    return out.select(
        "date",
        n_exp.alias("n_expected"),
        F.coalesce(F.col("n_reporting"), F.lit(0)).alias("n_reporting"),
        F.when(n_exp > 0, F.coalesce(F.col("n_reporting"), F.lit(0)) / n_exp).alias("unit_rate"),
        F.when(F.col("_n") > 0, F.col("_mt") / F.col("_n")).alias("missing_tourists"),
        F.when(F.col("_n") > 0, F.col("_mn") / F.col("_n")).alias("missing_nights"),
    )


def nonresponse_adjusted_totals(
    panel: DataFrame, establishments: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Per month and province of the register: observed sums of the establishments expected to
    report, and estimates in which each missing form counts as the average form.

    An estimate is NULL where no expected establishment reported.
    """
    forms = panel.groupBy("unit_id", period_date("period").alias("date")).agg(
        F.sum("tourists").alias("_t"), F.sum("nights").alias("_n"), F.lit(1).alias("_form")
    )
    expected = expected_units(establishments, first_month, last_month, keep=["province"])
    totals = expected.join(forms, ["unit_id", "date"], "left").groupBy("date", "province").agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count("_form").alias("n_reporting"),
        F.coalesce(F.sum("_t"), F.lit(0)).alias("tourists"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("nights"),
    )
    return totals.withColumns(
        {f"{y}_estimated": F.try_divide(F.col(y).cast("double") * F.col("n_expected"), F.col("n_reporting")) for y in ("tourists", "nights")}
    )
