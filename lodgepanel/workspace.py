"""Where jobs keep their intermediate tables.

Stage tables (the clean panel, the merged panel, feature tables, fitted-model dumps) are
written once per Spark application under a shared folder and read back. Writing them cuts
the lineage, so a lost executor costs a re-read of Parquet rather than a recomputation of
the whole plan, and later jobs of the same application reuse them.

The folder is taken from the session: ``spark.checkpoint.dir`` when set, else the
SparkContext checkpoint directory, else the SQL warehouse directory. All three are shared
storage on a cluster. Nothing here is ever deleted; each application writes into its own
sub-folder.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Hashable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RUN_ID = uuid.uuid4().hex[:12]
_LOCK = threading.Lock()
_STAGES: dict[tuple, tuple[str, StructType]] = {}

# Largest lookup table, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder this application writes its stage tables to."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    app = spark.sparkContext.applicationId
    return f"{root.rstrip('/')}/lodgepanel/{app}-{_RUN_ID}"


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under this application's work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


_LISTED = threading.local()


def one_listing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that lists each data folder once, however many stage tables it looks up.

    Jobs that it calls share its listings; the next job lists again.
    """

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        if getattr(_LISTED, "keys", None) is not None:
            return job(*args, **kwargs)
        _LISTED.keys = {}
        try:
            return job(*args, **kwargs)
        finally:
            _LISTED.keys = None

    return run


def source_key(spark: SparkSession, data_dir: str) -> str:
    """Names the present content of a data folder: its path and a digest of the paths, sizes
    and modification times of its Parquet files. Only the file listing is read, once within
    a job marked by ``one_listing``."""
    listed = getattr(_LISTED, "keys", None)
    if listed is None:
        return _list_files(spark, data_dir)
    if data_dir not in listed:
        listed[data_dir] = _list_files(spark, data_dir)
    return listed[data_dir]


def _list_files(spark: SparkSession, data_dir: str) -> str:
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{data_dir.rstrip('/')}/*.parquet")
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    )
    n, digest = files.agg(F.count(F.lit(1)), F.sum("h")).first()
    return f"{data_dir}@{n}:{digest}"


def stage_table(
    spark: SparkSession,
    key: Hashable,
    build: Callable[[], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Build ``build()`` once per application and key, write it as Parquet, read it back.

    The key must name the inputs that determine the table (for example ``source_key`` of the
    data folder and the measure), so two different inputs never share a table. ``partition_by``
    lays the table out in folders so later filters on those columns prune files.
    """
    full_key = (spark.sparkContext.applicationId, key)
    with _LOCK:
        stage = _STAGES.get(full_key)
    if stage is None:
        name = "-".join(re.sub(r"\W+", "_", str(part))[-40:] for part in (key if isinstance(key, tuple) else (key,)))
        path = work_path(spark, name)
        table = build()
        writer = table.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        with _LOCK:
            stage = _STAGES[full_key] = (path, table.schema)
    path, schema = stage
    return spark.read.schema(schema).parquet(path)


def written_lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """An aggregate written once under the work folder and read back, with whether it may
    be broadcast: its row count, read from the Parquet footers without recomputing it, is
    at most ``max_rows``."""
    path = work_path(df.sparkSession, "lookup")
    df.write.mode("errorifexists").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back, back.count() <= max_rows


def sized_lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """An aggregate to join back to its rows, broadcast only when it is proven small.

    At most ``max_rows`` rows (see ``written_lookup``) get a broadcast hint; a larger
    table is returned as it is and the join shuffles both sides on the keys.
    """
    back, small = written_lookup(df, max_rows)
    return F.broadcast(back) if small else back
