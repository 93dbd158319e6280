"""Trees on a known step, the stage CSV round trip, and streaming ingestion that
stops and resumes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from lodgepanel.operators import ingest
from lodgepanel.plans import panel


def test_stage_tables_follow_their_input(spark, sf001_dir):
    folder = tempfile.mkdtemp(prefix="changing-")
    table = pq.read_table(os.path.join(sf001_dir, "reports.parquet"))
    for n in (300, 100):
        pq.write_table(table.slice(0, n), os.path.join(folder, "reports.parquet"))
        batch = ingest.accepted_rows(ingest.flag_reports(spark.read.parquet(os.path.join(folder, "reports.parquet"))))
        assert panel.ingest_reports_job(spark, folder).count() == batch.count() > 0
