"""Declared schemas and column roles of the survey tables.

The survey extract carries no trustworthy schema of its own, so every reader in this
package applies the schemas below instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ("tourists", "nights")

# Keys of a report line: one establishment, one month, one country of origin.
LINE_KEYS = ("unit_id", "period", "country")

# Area levels from the finest to the coarsest.
AREA_LEVELS = ("municipality", "county", "province")

# Rolling frame sizes and lag depth used by the feature tables.
ROLLING_SIZES = (3, 6, 9, 12)
LAG_DEPTH = 12

RAW_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("unit_type", T.IntegerType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("municipality", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("tourists", T.DoubleType()),
        T.StructField("nights", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("tourists", T.LongType()),
        T.StructField("nights", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ESTABLISHMENTS_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit_type", T.IntegerType()),
        T.StructField("nace", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("municipality", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("open_months", T.ArrayType(T.IntegerType())),
        T.StructField("registered_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

COUNTRIES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("eu_member", T.BooleanType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("municipality", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

# The clean panel: one row per accepted report line.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("unit_type", T.IntegerType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("municipality", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("tourists", T.LongType()),
        T.StructField("nights", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PANEL_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)

TABLE_SCHEMAS = {
    "reports": RAW_REPORTS_SCHEMA,
    "revisions": REVISIONS_SCHEMA,
    "establishments": ESTABLISHMENTS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "areas": AREAS_SCHEMA,
}

# Columns that identify a row or locate it; never model predictors.
ID_COLUMNS = ("row_id", "unit_id", "period", "country", "unit_type", "province", "county", "municipality")

# Identifier-like columns the tree models still use as predictors.
TREE_EXTRA_PREDICTORS = ("period", "unit_type", "country")


def other_measure(y: str) -> str:
    """The measure that is not ``y``."""
    if y not in MEASURES:
        raise ValueError(f"unknown measure {y!r}; expected one of {MEASURES}")
    return MEASURES[1] if y == MEASURES[0] else MEASURES[0]
