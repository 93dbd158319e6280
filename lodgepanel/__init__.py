"""lodgepanel: feature engineering, per-country models and imputation for monthly
accommodation survey panels, written as Spark DataFrame and MLlib jobs.

Layers:

- ``sources``: typed readers and writers (survey tables, stage CSV, partitioned export).
- ``functions``: column expressions (period parsing, calendar, deadlines, rounding).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, revisions, windows,
  aggregates, model preparation, linear and tree models, metrics).
- ``plans``: end-to-end jobs that take a SparkSession and a data folder.
- ``streaming``: Structured Streaming versions of ingestion, revisions and totals.
"""

from lodgepanel.schema import MEASURES, PANEL_COLUMNS

__all__ = ["MEASURES", "PANEL_COLUMNS"]
