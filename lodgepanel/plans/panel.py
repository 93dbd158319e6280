"""The two base stages every other job reads: the clean panel and the merged panel.

``ingested`` deduplicates and validates the raw extract and writes one table with a
``status`` partition, so the clean panel and the quarantine are two folders of a single
write. ``merged_panel`` applies the corrections on top of the clean panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.operators import ingest, revisions
from lodgepanel.schema import PANEL_COLUMNS
from lodgepanel.sources.tables import read_table
from lodgepanel.workspace import source_key, stage_table


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged reports (see ``ingest.flag_reports``), written once per application."""
    return stage_table(
        spark,
        ("ingested", source_key(spark, data_dir)),
        lambda: ingest.flag_reports(read_table(spark, data_dir, "reports")),
        partition_by=("status",),
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted report rows, one per row_id, with normalised types."""
    return ingest.accepted_rows(ingested(spark, data_dir))


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted report rows as they were loaded, repeated loads included."""
    return ingest.accepted_rows(ingest.flag_rows(read_table(spark, data_dir, "reports")))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected report rows as read, with the first reason that applies."""
    return ingest.rejected_rows(ingested(spark, data_dir))


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel: clean report rows with corrections applied, written once per application.

    Repeated loads are dropped where rows meet their corrections, in the same shuffle.
    """
    return stage_table(
        spark,
        ("panel", source_key(spark, data_dir)),
        lambda: revisions.apply_revisions(
            loaded_rows(spark, data_dir),
            read_table(spark, data_dir, "revisions"),
            read_table(spark, data_dir, "establishments"),
        ),
    ).select(*PANEL_COLUMNS)


def ingest_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel rows of the raw extract; the quarantine is written beside them."""
    return clean_panel(spark, data_dir)


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per reason and raw period text."""
    return ingest.quarantine_counts(quarantine(spark, data_dir))


def apply_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged panel."""
    return merged_panel(spark, data_dir)


def revision_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the corrections, how each of them fared."""
    return revisions.revision_audit(
        clean_panel(spark, data_dir),
        read_table(spark, data_dir, "revisions"),
        read_table(spark, data_dir, "establishments"),
    )


def revision_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the corrections, days from each form's arrival to its corrections."""
    return revisions.revision_latency(clean_panel(spark, data_dir), read_table(spark, data_dir, "revisions"))


__all__ = [
    "F",
    "apply_revisions_job",
    "clean_panel",
    "ingest_reports_job",
    "ingested",
    "merged_panel",
    "quarantine",
    "quarantine_summary_job",
    "revision_audit_job",
    "revision_latency_job",
]
