"""Merging late corrections into the clean panel.

A report line is ``(unit_id, period, country)``. Every accepted report row and every
distinct correction is a version of its line, stamped with ``received_at``. Per line the
latest version wins; a tie goes to a correction over a report row, then to the higher
``revision_id``. A winning "U" replaces the line by one row with the corrected measures,
a winning "D" removes the line, and a winning report row leaves the line's rows as they are.

The panel is shuffled once: report rows and the best correction of each line meet in a window
over the line, with all lines of an establishment kept together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepanel.functions.calendar import period_date
from lodgepanel.operators.quantiles import exact_quantiles
from lodgepanel.operators.timeliness import form_arrivals
from lodgepanel.schema import LINE_KEYS, PANEL_COLUMNS

VALID_OPS = ("U", "D")
_ATTRS = ("unit_type", "province", "county", "municipality", "beds")


def normalise_revisions_stream(revisions: DataFrame) -> DataFrame:
    """``op`` trimmed and upper-cased and ``period`` as int, row by row.

    Repeated corrections need no deduplication for the winner per line: the same
    version wins however often it arrives.
    """
    return revisions.select(
        "revision_id",
        "unit_id",
        F.col("period").try_cast("int").alias("period"),
        "country",
        F.upper(F.trim("op")).alias("op"),
        "tourists",
        "nights",
        "received_at",
    )


def normalise_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``revision_id``, ``op`` trimmed and upper-cased, ``period`` as int."""
    return normalise_revisions_stream(revisions.dropDuplicates(["revision_id"]))


def _known_units(panel: DataFrame, establishments: DataFrame) -> DataFrame:
    return panel.select("unit_id").union(establishments.select("unit_id")).distinct()


def best_corrections(panel: DataFrame, revisions: DataFrame, establishments: DataFrame) -> DataFrame:
    """Per line, ``rev``: its latest valid correction (struct of received_at, revision_id, op,
    tourists, nights). ``revisions`` must be normalised."""
    usable = revisions.where(F.col("op").isin(*VALID_OPS)).join(
        _known_units(panel, establishments), "unit_id", "left_semi"
    )
    return usable.groupBy(*LINE_KEYS).agg(
        F.max(F.struct("received_at", "revision_id", "op", "tourists", "nights")).alias("rev")
    )


def line_outcomes(panel: DataFrame, revisions: DataFrame, establishments: DataFrame) -> DataFrame:
    """Per corrected line: the winning correction and whether it beats the report rows.

    ``revisions`` must be normalised. Columns: the line keys, ``rev`` (struct of the best
    correction: received_at, revision_id, op, tourists, nights), ``has_base``,
    ``base_latest`` (struct of the line's report row with the highest row_id) and
    ``revision_wins``.
    """
    best = best_corrections(panel, revisions, establishments)
    base_lines = (
        panel.join(best.select(*LINE_KEYS), list(LINE_KEYS), "left_semi")
        .groupBy(*LINE_KEYS)
        .agg(
            F.max("received_at").alias("base_received_at"),
            F.max(F.struct("row_id", *_ATTRS)).alias("base_latest"),
        )
    )
    return (
        best.join(base_lines, list(LINE_KEYS), "left")
        .withColumn("has_base", F.col("base_latest").isNotNull())
        .withColumn(
            "revision_wins",
            F.col("base_received_at").isNull() | (F.col("rev.received_at") >= F.col("base_received_at")),
        )
    )


def apply_revisions(panel: DataFrame, revisions: DataFrame, establishments: DataFrame) -> DataFrame:
    """The panel after corrections: latest version per line wins (see module docs).

    ``panel`` has accepted report rows, of which repeated loads count once; ``revisions`` is the
    raw corrections table.
    """
    best = best_corrections(panel, normalise_revisions(revisions), establishments)
    # A correction row has what a new line would have: the register's attributes, no row_id.
    corrections = best.join(establishments.select("unit_id", *_ATTRS), "unit_id", "left")
    versions = panel.select(*PANEL_COLUMNS).unionByName(corrections, allowMissingColumns=True)
    line = Window.partitionBy(*LINE_KEYS)
    # Repeated loads of a row are copies, so they are neighbours within their line.
    repeated = F.col("row_id") == F.lag("row_id").over(line.orderBy("row_id"))
    once = versions.repartition("unit_id").withColumn("_repeated", F.coalesce(repeated, F.lit(False))).where("not _repeated")
    seen = once.withColumns(
        {
            "_rev": F.max("rev").over(line),
            "_base_id": F.max("row_id").over(line),
            "_base_received_at": F.max("received_at").over(line),
        }
    )
    wins = F.col("_rev").isNotNull() & (
        F.col("_base_received_at").isNull() | (F.col("_rev.received_at") >= F.col("_base_received_at"))
    )
    # The one row that a winning update leaves: the latest report row, else the correction's own.
    updated = (F.col("_rev.op") == "U") & F.col("row_id").eqNullSafe(F.col("_base_id"))
    kept = seen.withColumn("_wins", wins).where(F.when(F.col("_wins"), updated).otherwise(F.col("rev").isNull()))
    corrected = {c: F.when(F.col("_wins"), F.col(f"_rev.{c}")).otherwise(F.col(c)) for c in ("tourists", "nights", "received_at")}
    row_id = F.coalesce("row_id", -F.col("_rev.revision_id"))
    return kept.withColumns({"row_id": row_id, **corrected}).select(*PANEL_COLUMNS)


def revision_audit(panel: DataFrame, revisions: DataFrame, establishments: DataFrame) -> DataFrame:
    """Per month of the corrections: how many arrived, won as update, delete or insert,
    lost to a newer version, or carried an unknown operation."""
    revs = normalise_revisions(revisions)
    outcomes = line_outcomes(panel, revs, establishments).select(
        *LINE_KEYS,
        F.col("rev.revision_id").alias("win_id"),
        "revision_wins",
        "has_base",
    )
    scored = revs.join(outcomes, list(LINE_KEYS), "left")
    valid = F.col("op").isin(*VALID_OPS)
    won = valid & F.coalesce(F.col("revision_wins") & (F.col("revision_id") == F.col("win_id")), F.lit(False))
    known = F.col("win_id").isNotNull()
    return scored.groupBy(period_date("period").alias("date")).agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(won & (F.col("op") == "U")).alias("n_updates"),
        F.count_if(won & (F.col("op") == "D")).alias("n_deletes"),
        F.count_if(won & (F.col("op") == "U") & ~F.col("has_base")).alias("n_inserts"),
        F.count_if(valid & known & ~won).alias("n_superseded"),
        F.count_if(~valid).alias("n_invalid_op"),
    )


def revision_latency(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per month of the corrections: how long after its form arrived each correction came.

    A form is an establishment's report for one month; it arrives with its earliest
    accepted report row. Every valid correction ("U" or "D", one per revision_id) is
    measured in days from the arrival of its form to its own ``received_at``; a negative
    value means the correction came before the form. Corrections of forms that never
    arrived have no latency and are counted as unmatched.

    Columns: date, n_corrections, n_unmatched, mean_days, median_days, p90_days, max_days.
    The quantiles are exact (``exact_quantiles``), so a month holding most corrections is
    never gathered into one task.
    """
    revs = normalise_revisions(revisions).where(F.col("op").isin(*VALID_OPS))
    forms = form_arrivals(panel)
    days = (F.unix_micros("received_at") - F.unix_micros("arrival")) / F.lit(86_400_000_000.0)
    measured = revs.join(forms, ["unit_id", "period"], "left").select(
        period_date("period").alias("date"), days.alias("days")
    )
    stats = measured.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_corrections"),
        F.count_if(F.col("days").isNull()).alias("n_unmatched"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    q = exact_quantiles(measured, ["date"], "days", [0.5, 0.9]).select(
        F.col("date").alias("_date"), F.col("q0").alias("median_days"), F.col("q1").alias("p90_days")
    )
    return stats.join(q, stats["date"].eqNullSafe(q["_date"]), "left").select(
        "date", "n_corrections", "n_unmatched", "mean_days", "median_days", "p90_days", "max_days"
    )
