"""Report lines whose figures can't be true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import period_date


def implausible_lines(panel: DataFrame, establishments: DataFrame) -> DataFrame:
    """Panel lines that break a rule, with the rules they break.

    ``fewer_nights``: fewer nights than tourists, who stay a night at least.
    ``over_capacity``: the nights of the whole form, over all countries, exceed what the
    establishment's beds allow in that month. Never true for establishments not registered.
    """
    form = Window.partitionBy("unit_id", "period")
    days = F.dayofmonth(F.last_day(period_date("period")))
    lines = panel.select("row_id", "unit_id", "period", "country", "tourists", "nights", F.sum("nights").over(form).alias("_form"))
    return (
        lines.join(establishments.select("unit_id", F.col("beds").cast("long").alias("_beds")), "unit_id", "left")
        .withColumn("fewer_nights", F.coalesce(F.col("nights") < F.col("tourists"), F.lit(False)))
        .withColumn("over_capacity", F.coalesce(F.col("_form") > F.col("_beds") * days, F.lit(False)))
        .where("fewer_nights or over_capacity")
        .select("row_id", "unit_id", "period", "country", "tourists", "nights", "fewer_nights", "over_capacity")
    )
