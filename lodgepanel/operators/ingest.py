"""Cleaning of the raw survey extract.

The extract is loaded with repeated rows, NaN measures, malformed periods, missing
countries and negative counts. ``flag_reports`` turns it into one row per ``row_id`` with
normalised values and a rejection reason; ``accepted_rows`` and ``rejected_rows`` split
that result into the clean panel and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import is_valid_period, valid_period_int
from lodgepanel.schema import MEASURES, PANEL_COLUMNS, RAW_REPORTS_SCHEMA

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ("bad_period", "no_country", "negative_measure")

# Rows whose ids share all but so many low bits are deduplicated in one place.
NEAR_IDS_LOG2 = 12

RAW_COLUMNS = tuple(f.name for f in RAW_REPORTS_SCHEMA.fields)


def measure_value(c: str | Column) -> Column:
    """A read measure as a nullable long: NaN and NULL both become NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double")).cast("long")


def reject_reason(period: Column, country: Column, tourists: Column, nights: Column) -> Column:
    """The first rejection reason that applies to a row, or NULL for an accepted row."""
    return (
        F.when(~is_valid_period(period), F.lit("bad_period"))
        .when(country.isNull(), F.lit("no_country"))
        .when((tourists < 0) | (nights < 0), F.lit("negative_measure"))
    )


def drop_repeated_loads(raw: DataFrame) -> DataFrame:
    """One row per ``row_id``. Rows sharing a ``row_id`` are repeated loads of the same
    row, exact copies, so dropping whole-row duplicates keeps exactly one of each.

    ``distinct`` plans as a hash aggregate on all columns. (Deduplicating on the key
    alone keeps the other columns with ``first``, which cannot use a hash buffer for
    strings and falls back to sorting every row twice.) Ranges of ``row_id`` stay together
    in the shuffle: neighbouring rows belong to one form and share most of their values, so
    what is shuffled and written compresses to about half.
    """
    if raw.isStreaming:
        return raw.distinct()
    near = raw.withColumn("_near", F.shiftright("row_id", NEAR_IDS_LOG2))
    return near.repartition("_near").distinct().drop("_near")


def flag_rows(rows: DataFrame) -> DataFrame:
    """The columns of ``flag_reports`` for every row, repeated loads included."""
    t = measure_value("tourists")
    n = measure_value("nights")
    return rows.select(
        "row_id",
        "unit_id",
        valid_period_int("period").alias("period"),
        "country",
        "unit_type",
        "province",
        "county",
        "municipality",
        "beds",
        t.alias("tourists"),
        n.alias("nights"),
        "received_at",
        F.col("period").alias("period_text"),
        F.col("tourists").alias("tourists_read"),
        F.col("nights").alias("nights_read"),
        reject_reason(F.col("period"), F.col("country"), t, n).alias("reason"),
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def flag_reports(raw: DataFrame) -> DataFrame:
    """Deduplicated reports with both the read and the normalised values and a reason.

    Columns: the panel columns (``period`` as int, measures as long), ``period_text``,
    ``tourists_read``, ``nights_read`` (the values as read), ``reason`` and ``status``
    ('accepted' or 'rejected'), a column meant for laying out the written table.
    """
    return flag_rows(drop_repeated_loads(raw))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """The clean panel: accepted rows with the panel columns."""
    return flagged.where(F.col("status") == "accepted").select(*PANEL_COLUMNS)


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """The quarantine: rejected rows as read, with their reason."""
    read_back = {"period": "period_text", "tourists": "tourists_read", "nights": "nights_read"}
    cols = [F.col(read_back.get(c, c)).alias(c) for c in RAW_COLUMNS]
    return flagged.where(F.col("status") == "rejected").select(*cols, "reason")


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason and raw period text (a NULL period is its own group)."""
    return quarantine.groupBy("reason", F.col("period").alias("period_text")).agg(F.count(F.lit(1)).alias("n_rows"))


__all__ = [
    "MEASURES",
    "REJECT_REASONS",
    "accepted_rows",
    "drop_repeated_loads",
    "flag_reports",
    "flag_rows",
    "measure_value",
    "quarantine_counts",
    "reject_reason",
    "rejected_rows",
]
