"""Shards of equal size from one exchange, by histogram sort.

Rows are ordered by a key. Before anything moves, the boundaries between shards are found:
every task counts the bytes and rows of its own keys below a set of probes, the counts are
added up, and the probes close in on the wanted positions until each boundary is exact
enough. Then each row is sent to its place once.

Shards are made of pieces, so that no task sorts a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgepanel.llm.tables import read_table, written

LOW, WIDTH = -(2**63), 2**64
MOST_PIECES = 16384


@dataclass
class Boundary:
    """A wanted number of bytes, and the closest known keys on both sides of it.

    Keys are pairs of 64-bit integers read as one whole number.
    """

    target: int
    low: int
    high: int
    low_sums: tuple[int, int]
    high_sums: tuple[int, int]

    def settled(self, slack: int) -> bool:
        missed = min(self.target - self.low_sums[0], self.high_sums[0] - self.target)
        return missed <= slack or self.high_sums[1] - self.low_sums[1] <= 1 or self.high - self.low <= 1

    def nearest(self) -> tuple[int, tuple[int, int]]:
        below = self.target - self.low_sums[0] <= self.high_sums[0] - self.target
        return (self.low, self.low_sums) if below else (self.high, self.high_sums)

    def probes(self, n: int) -> list[int]:
        span = self.high - self.low
        return [self.low + span * k // (n + 1) for k in range(n + 1)] + [min(self.high, WIDTH * WIDTH - 1)]


def _pair(key: int) -> tuple[int, int]:
    return LOW + key // WIDTH, LOW + key % WIDTH


def _places(first: np.ndarray, second: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """For each key pair, how many probes are at most that key."""
    low = np.searchsorted(probes["a"], first, side="left")
    high = np.searchsorted(probes["a"], first, side="right")
    place = high.copy()
    tied = np.flatnonzero(low < high)
    for a in np.unique(first[tied]):
        rows = tied[first[tied] == a]
        start, end = low[rows[0]], high[rows[0]]
        place[rows] = start + np.searchsorted(probes["b"][start:end], second[rows], side="right")
    return place


def _as_array(keys: list[int]) -> np.ndarray:
    return np.array([_pair(k) for k in keys], dtype=[("a", "i8"), ("b", "i8")])


def _between(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int, int]]:
    """Bytes, rows, first and last key of what lies below, between and above the probes."""
    limits = _as_array(probes)
    names = ["place", "bytes", "rows", "a0", "b0", "a1", "b1"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, size = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            if not len(first):
                continue
            order = np.lexsort((second, first))
            first, second, size = first[order], second[order], size[order]
            place = _places(first, second, limits)
            begin = np.flatnonzero(np.diff(place, prepend=-1))
            end = np.append(begin[1:], len(place)) - 1
            columns = [place[begin], np.add.reduceat(size, begin), end - begin + 1, first[begin], second[begin], first[end], second[end]]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype("i8")) for x in columns], names)

    counted = keys.mapInArrow(count, ", ".join(f"{n} long" for n in names)).groupBy("place").agg(
        F.sum("bytes"), F.sum("rows"), F.min(F.struct("a0", "b0")), F.max(F.struct("a1", "b1"))
    )
    whole = lambda pair: (pair[0] - LOW) * WIDTH + pair[1] - LOW
    found = [(0, 0, 0, 0)] * (len(probes) + 1)
    for place, size, rows, first, last in counted.collect():
        found[place] = size, rows, whole(first), whole(last)
    return found


def find_boundaries(keys: DataFrame, parts: int, tolerance: float, probes_each: int = 16) -> list[tuple[int, tuple[int, int]]]:
    """The ``parts`` - 1 inner boundaries that cut ``keys`` into parts of equal bytes.

    ``keys`` holds two long columns that order the rows, and a size. A boundary is settled
    when it misses its position by at most ``tolerance`` parts, or when a single key lies
    there, whose rows can't be told apart.
    """
    size, rows = keys.agg(F.coalesce(F.sum(keys.columns[2]), F.lit(0)), F.count(F.lit(1))).first()
    slack = int(tolerance * size / parts)
    found = [Boundary(size * k // parts, 0, WIDTH * WIDTH, (0, 0), (size, rows)) for k in range(1, parts)]
    while open_ones := [b for b in found if not b.settled(slack)]:
        # The known ends are probed again: all keys are counted, not only those between them.
        probes = sorted({p for b in open_ones for p in b.probes(probes_each)})
        between = _between(keys, probes)
        sums = np.cumsum([[0, 0], *([x[0], x[1]] for x in between)], axis=0).tolist()
        ends = [x[0] for x in sums[1:]]
        for b in open_ones:
            k = min(bisect_right(ends, b.target), len(between) - 1)
            # The boundary lies among the keys of interval k; their range is closer than the probes.
            b.low, b.high = between[k][2], between[k][3] + 1
            b.low_sums, b.high_sums = tuple(sums[k]), tuple(sums[k + 1])
    return [b.nearest() for b in found]


def range_pieces(
    df: DataFrame, keys: tuple[Column, Column], size: Column, groups: int = 1, piece_bytes: int = 32 << 20, tolerance: float = 0.001
) -> tuple[DataFrame, list[int]]:
    """``df`` with ``__piece``, and the number of rows before each piece.

    Pieces follow each other in the order of ``keys``, hold nearly equal bytes and number a
    multiple of ``groups``. They have ``piece_bytes`` or less, unless that takes more than
    MOST_PIECES: what the boundaries cost doesn't grow with the data. The keys stay as
    ``__a`` and ``__b``, nulls as the smallest value. Equal tables give equal pieces, however
    their rows are dealt.
    """
    first, second = (F.coalesce(k.cast("long"), F.lit(LOW)) for k in keys)
    table = written(df.select(first.alias("a"), second.alias("b"), size.cast("long").alias("size")), "sort-keys")
    total = table.agg(F.sum("size")).first()[0] or 0
    pieces = groups * max(1, min(-(-total // (groups * piece_bytes)), MOST_PIECES // groups))
    cuts = find_boundaries(table, pieces, tolerance)
    limits = _as_array([key for key, _ in cuts])

    @F.pandas_udf("int")
    def piece_of(a, b):
        import pandas as pd

        return pd.Series(_places(a.to_numpy(), b.to_numpy(), limits))

    placed = df.withColumns({"__a": first, "__b": second}).withColumn("__piece", piece_of("__a", "__b"))
    return placed, [0, *(rows for _, (_, rows) in cuts)]


def balanced_shards(
    df: DataFrame, keys: tuple[Column, Column], size: Column, shards: int = 8, piece_bytes: int = 32 << 20, tolerance: float = 0.001
) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: shards of equal size, each ordered by ``keys``.

    ``keys`` are two long columns, the second to tell rows apart that agree in the first;
    nulls count as the smallest value. ``slot`` runs from 0 in each shard without gaps. Only
    rows equal in both keys can't be separated. One task sorts a piece of about ``piece_bytes``
    (see ``range_pieces``). Columns named shard or slot are replaced; an empty table stays empty.
    """
    placed, rows_before = range_pieces(df.drop("shard", "slot"), keys, size, shards, piece_bytes, tolerance)
    each = len(rows_before) // shards
    offsets = [rows - rows_before[k - k % each] for k, rows in enumerate(rows_before)]
    piece = F.col("__piece")
    in_piece = Window.partitionBy("__piece").orderBy("__a", "__b")
    return (
        placed.withColumn("slot", F.row_number().over(in_piece) - 1 + F.get(F.lit(offsets), piece))
        .withColumn("shard", F.floor(piece / each).cast("int"))
        .drop("__piece", "__a", "__b")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of nearly equal bytes.

    They are ordered by a hash of the text, which mixes topics and sources and puts equal
    texts side by side.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = balanced_shards(docs, (F.xxhash64("text"), F.col("doc_id")), size, shards)
    return placed.select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
