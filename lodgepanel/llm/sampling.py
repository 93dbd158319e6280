"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """Remainder of the CRC-32 of a document's id written as text; splits ids into folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def bounded_sample(df: DataFrame, key: Column, bound: int) -> DataFrame:
    """About ``bound`` rows of ``df`` at most, chosen by a hash of ``key``; all if there are fewer.

    For training data only.
    """
    share = min(1.0, bound / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
