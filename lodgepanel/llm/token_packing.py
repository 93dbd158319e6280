"""Packing documents into training sequences with minimum bin slack.

Documents are cut into pieces that fit a sequence. What is left to solve is which pieces
share one. Only the number of pieces of each length matters for that, and there are no more
lengths than a sequence has tokens, whatever the size of the corpus. For each sequence, a
subset-sum over a bitset finds the lengths that come closest to filling it, and the same
choice is repeated for as long as pieces of those lengths last. Every piece then looks up its
place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgepanel.llm.byte_bpe import ByteBpe
from lodgepanel.llm.tables import read_table, written
from lodgepanel.workspace import sized_lookup

CAPACITY = 2048
END_OF_TEXT = 1

PIECES = (
    "doc_id long, start long, length int, ids array<int>, ids_crc32 long, doc_tokens long, part int, rank long"
)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document and an end token, cut into pieces of at most ``capacity``.

    ``part`` and ``rank`` number the pieces of equal length within a task. A null text is
    empty, so its document is the end token alone. Added tokens are found in texts too.
    """
    encoder = ByteBpe.read(tokenizer_file, find_added=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows, kept = [], []
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text or "").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, zlib.crc32(piece), total, part, seen[length]))
                        kept.append(piece)
                        seen[length] += 1
                doc_id, start, length, crc, total, parts, rank = zip(*rows, strict=True)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype("i4")
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(kept), "<i4"))
                columns = [
                    pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), ids, pa.array(crc, pa.int64()),
                    pa.array(total, pa.int64()), pa.array(parts, pa.int32()), pa.array(rank, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that a bin with the longest piece is filled best.

    Bit s of ``reached`` says that a sum of s can be made. Each step adds one length a given
    number of times; going back through the steps tells which of them made the best sum.
    """
    first = max(counts)
    room = capacity - first
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == first), room // length)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {first: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, per bin, first bin, offset).

    From the first rank on, ``per bin`` pieces of that length go to each bin in turn, side by
    side from the offset on.
    """
    counts, ranks, bins, places = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), 0, []
    while counts:
        used = fullest(counts, capacity)
        repeats, offset = min(counts[n] // k for n, k in used.items()), 0
        for length, k in used.items():
            places.append((length, ranks[length], k, bins, offset))
            offset += length * k
            ranks[length] += k * repeats
            counts[length] -= k * repeats
            if not counts[length]:
                del counts[length]
        bins += repeats
    return sorted(places)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in that sequence.

    Sequences hold at most ``capacity`` tokens without gaps from offset 0; what is missing at
    the end is padding. Rows that repeat a doc_id are packed like any others. Columns other than
    doc_id and text are left out. An empty table gives no pieces.
    """
    pieces = written(token_pieces(docs, tokenizer_file, capacity), "pieces")
    per_task = written(pieces.groupBy("part", "length").count(), "piece-counts")
    totals = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    length, rank, per_bin, first_bin, offset = np.array(plan_bins(totals, capacity), dtype="i8").reshape(-1, 5).T
    keys = (length << 48) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, r = lengths.to_numpy("i8"), ranks.to_numpy("i8")
        k = np.searchsorted(keys, (n << 48) + r, side="right") - 1
        bins, slot = np.divmod(r - rank[k], per_bin[k])
        return pd.DataFrame({"sequence_id": first_bin[k] + bins, "offset": offset[k] + slot * n})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each task and length: broadcast only while that is little.
    before = sized_lookup(per_task.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), 500_000)
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", place("length", F.col("rank") + F.col("before")))
        .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes; the ids themselves are left out.

    ``tokenizer_file`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    The json file of the same tokenizer lies beside it.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), file).drop("ids")
