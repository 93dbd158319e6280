"""Aligning the tokens of two tokenizers over the same texts.

Both cut a text into byte ranges. Sorted by their starts, tokens of either side form a group as
long as the next one starts before the furthest end so far; where it starts at that end, both
tokenizers have a boundary and a new group begins. Inside a group, every pair of tokens whose
ranges overlap is a link. How often each pair of ids is linked over the whole corpus tells which
tokens correspond.

Documents are aligned in blocks of bounded size. A block asks once for the corpus-wide counts of
the pairs that occur in it, so neither texts nor single links are shuffled, and the table of
pairs, which grows with the corpus, is never broadcast.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm.byte_bpe import ByteBpe
from lodgepanel.llm.tables import read_table, written

BLOCK_BYTES = 512 << 10  # text aligned together; larger arrays cost more to allocate than to fill
ALIGNED = (
    "block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places array<int>, times array<int>, pairs array<long>, links array<long>"
)


@dataclass(frozen=True)
class PieceModel:
    """A piece vocabulary with byte fallback, whose pieces mark a space by U+2581."""

    model: bytes

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """What each piece stands for in a text."""
        pieces = self.processor
        return [
            bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
            for k in range(pieces.get_piece_size())
        ]


@dataclass
class Alignment:
    """Tokens of one or more texts, side by side: ids, byte ranges, groups and links.

    Tokens of A come first, then those of B. ``group`` numbers the group of each token; ``links``
    pairs positions in A with positions in B.
    """

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_a: int

    @cached_property
    def order(self) -> np.ndarray:
        return np.lexsort((self.end, self.start))

    @cached_property
    def group(self) -> np.ndarray:
        reached = np.maximum.accumulate(self.end[self.order])
        opens = np.ones(len(reached), bool)
        opens[1:] = self.start[self.order][1:] >= reached[:-1]
        group = np.empty(len(reached), "i8")
        group[self.order] = np.cumsum(opens) - 1
        return group

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each A token with the run of B tokens that its range touches."""
        first = np.searchsorted(self.end[self.n_a :], self.start[: self.n_a], side="right")
        count = np.searchsorted(self.start[self.n_a :], self.end[: self.n_a], side="left") - first
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(np.arange(self.n_a), count), np.repeat(first, count) + within


def written_groups(found: Alignment, table: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text in fields of fixed width, padded by zero bytes, and the field of each token.

    ``table`` has, for each separator in ",|;" and none, every id followed by it.
    """
    side = np.arange(len(found.ids)) >= found.n_a
    order = np.lexsort((np.arange(len(side)), side, found.group))
    group, side = found.group[order], side[order]
    after = np.full(len(order), 3)
    after[:-1] = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
    return table[after, found.ids[order]].tobytes(), order


def align_block(texts: list[str | None], first: ByteBpe, second: PieceModel, sizes: tuple[np.ndarray, np.ndarray], table: np.ndarray) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """For each text its counts, digest, and pairs of ids; and the distinct pairs of all with their links."""
    expected = [(" " + text).encode("utf-8", "surrogatepass") if text else b"" for text in texts]
    both = [(first.encode(" " + text), np.array(second.processor.encode(text, num_threads=1), "i8")) if text else None for text in texts]
    used = [
        k for k, ids in enumerate(both)
        if ids and sizes[0][ids[0]].sum() == len(expected[k]) and b"".join(map(second.bytes_of.__getitem__, ids[1].tolist())) == expected[k]
    ]
    rows: list[tuple] = [(0, 0, 0, 0, "", [], [])] * len(texts)
    if not used:
        return rows, np.empty(0, "i8"), np.empty(0, "i8")
    ids = [np.concatenate([both[k][side] for k in used]).astype("i8") for side in (0, 1)]
    ends = [np.cumsum(sizes[side][ids[side]]) for side in (0, 1)]
    starts = [end - sizes[side][ids[side]] for side, end in enumerate(ends)]
    found = Alignment(np.concatenate(ids), np.concatenate(starts), np.concatenate(ends), len(ids[0]))
    a, b = found.links
    pairs, place, links = np.unique(ids[0][a] * len(second.bytes_of) + ids[1][b], return_inverse=True, return_counts=True)

    text, _ = written_groups(found, table)
    width = table.itemsize
    counts = np.array([[len(both[k][side]) for k in used] for side in (0, 1)])
    tokens, until = np.cumsum(counts.sum(0)), np.cumsum(counts, axis=1)
    link_ends = np.searchsorted(a, until[0], side="left")
    group_ends = found.group[until[0] - 1] + 1
    at = link_at = group_at = 0
    for n, k in enumerate(used):
        # No group joins two texts, so the last field of each ends with a separator that isn't its own.
        own = text[at * width : tokens[n] * width].translate(None, b"\0").rstrip(b";")
        places, times = np.unique(place[link_at : link_ends[n]], return_counts=True)
        rows[k] = (int(counts[0, n]), int(counts[1, n]), int(group_ends[n] - group_at), int(link_ends[n] - link_at), hashlib.sha256(own).hexdigest(), places, times)
        at, link_at, group_at = tokens[n], link_ends[n], group_ends[n]
    return rows, pairs, links


def aligned_blocks(docs: DataFrame, first: ByteBpe, second: PieceModel) -> DataFrame:
    """ALIGNED for each document: its counts, and its distinct pairs as places in its block's list.

    The first document of each block carries this list: ``pairs`` (id in A x vocabulary of B +
    id in B) and how many ``links`` each has in the block.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.ones(max(first.tokens.values()) + 1, "i8")
        for token, k in first.tokens.items():
            sizes[k] = len(token)
        both = sizes, np.array([len(piece) for piece in second.bytes_of], "i8")
        table = np.array([[f"{k}{separator}".encode() for k in range(max(map(len, both)))] for separator in (",", "|", ";", "")])
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
        for batch in batches:
            length = np.cumsum(batch.column(1).cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy("i8"))
            cuts = [0, *(np.flatnonzero(np.diff(length // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                rows, pairs, links = align_block(batch.column(1).slice(start, end - start).to_pylist(), first, second, both, table)
                n_a, n_b, groups, n_links, digests, places, times = zip(*rows, strict=True)
                empty = [None] * (len(rows) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex] * len(rows)), batch.column(0).slice(start, end - start),
                    *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups, n_links)), pa.array(digests), pa.array(places, ints), pa.array(times, ints),
                    pa.array([pairs, *empty], longs), pa.array([links, *empty], longs),
                ], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def align_tokens(docs: DataFrame, first: ByteBpe, second: PieceModel) -> DataFrame:
    """How the tokens of each document match between two tokenizers, one row per row of ``docs``.

    Returns doc_id, the number of tokens on both sides, of groups and of links, the SHA-256 of
    the groups as text (a1,a2|b1;a3|b2,b3), ``n_best`` and ``count_sum``. A pair of ids counts
    as often as it is linked in all documents. ``n_best`` is the number of links whose pair has
    the highest count of all pairs with this id of the second tokenizer, ``count_sum`` the sum of
    the counts over all links. Both tokenizers see a space before the text. Null and empty
    texts, and those that a tokenizer doesn't give back byte by byte, have no tokens: all numbers
    are 0 and the digest is empty. Rows that repeat a doc_id are aligned like any others.
    Other columns are left out; an empty table stays empty.
    """
    aligned = written(aligned_blocks(docs, first, second), "aligned-tokens")
    each = F.posexplode(F.arrays_zip("pairs", "links")).alias("place", "x")
    listed = aligned.where(F.col("pairs").isNotNull()).select("block", each).select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links"))
    totals = written(listed.groupBy("pair").agg(F.sum("links").alias("total")), "pair-counts")
    # One row for each id of the second vocabulary at most.
    id_b = F.pmod("pair", F.lit(len(second.bytes_of)))
    highest = totals.groupBy(id_b.alias("id_b")).agg(F.max("total").alias("highest"))
    rated = totals.withColumn("id_b", id_b).join(F.broadcast(highest), "id_b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = listed.join(rated, "pair").select(F.col("block").alias("asked_by"), "place", "total", "best")

    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"

    def add_up(own: pa.Table, answered: pa.Table) -> pa.Table:
        values = np.zeros((answered.num_rows, 2), "i8")
        if answered.num_rows:
            values[answered["place"].to_numpy()] = np.column_stack([answered["best"].to_numpy(), answered["total"].to_numpy()])
        lists = own["places"].combine_chunks()
        times = own["times"].combine_chunks().flatten().to_numpy()
        sums = np.zeros((len(times) + 1, 2), "i8")
        np.cumsum(values[lists.flatten().to_numpy()] * times[:, None], axis=0, out=sums[1:])
        until = np.cumsum([0, *lists.value_lengths().to_pylist()])
        best, total = (sums[until[1:]] - sums[until[:-1]]).T
        return own.select(numbers).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))

    documents = aligned.select("block", *numbers, "places", "times")
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(add_up, result)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, aligned between a byte-level vocabulary and one of pieces.

    byte_bpe_50k.tiktoken, the json file beside it and piece_bpe_32k.model lie in ``tokenizer_dir``,
    by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = PieceModel(file.read())
    return align_tokens(read_table(spark, data_dir, "documents"), ByteBpe.read(os.path.join(folder, "byte_bpe_50k.tiktoken"), find_added=False), pieces)
