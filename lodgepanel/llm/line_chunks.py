"""Removing passages of whole lines that repeat across documents.

A passage that was copied into many documents stands at another line number in each, and
between other lines. So every document lists the shortest runs of lines that have enough
words, one from each line on and one up to each line. Whatever longer passage repeats, such
runs inside it cover all of its lines, be they paragraphs or the short lines of a list. Runs
whose hash occurs again are compared byte by byte with the first occurrence, and removed if
equal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepanel.llm.tables import read_table, written
from lodgepanel.workspace import sized_lookup

LEAST_WORDS = 15  # shorter passages stay, however often they occur


def line_chunks(text: str) -> list[tuple[str, int]]:
    """The lines of a text with their number of words; joined by "\\n" they give it back."""
    return [(line, len(line.split())) for line in text.split("\n")]


def shortest_runs(words: list[int]) -> list[tuple[int, int]]:
    """First line and end of the shortest runs of LEAST_WORDS words from and up to each line.

    ``words`` counts those of each line. Runs begin and end with a line that has words.
    """
    before, runs = [0, *accumulate(words)], set()
    for line, own in enumerate(words):
        if own and before[line] + LEAST_WORDS <= before[-1]:
            runs.add((line, bisect_left(before, before[line] + LEAST_WORDS)))
        if own and before[line + 1] >= LEAST_WORDS:
            runs.add((bisect_right(before, before[line + 1] - LEAST_WORDS) - 1, line + 1))
    return sorted(runs)


def covering(runs: Iterable[tuple[int, int]]) -> list[int]:
    """Numbers of as few of the runs as hold every line that any of them holds."""
    kept: list[tuple[int, int, int]] = []
    for start, end, number in sorted(((start, end, k) for k, (start, end) in enumerate(runs)), key=lambda run: (run[0], -run[1])):
        if kept and end <= kept[-1][1]:
            continue
        while len(kept) > 1 and start <= kept[-2][1]:
            kept.pop()
        kept.append((start, end, number))
    return [number for *_, number in kept]


def _key() -> tuple[Column, Column]:
    """What tells documents apart, also where a doc_id is null or repeats."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_key"), F.xxhash64("text").alias("text_key")


def chunk_digests(docs: DataFrame) -> DataFrame:
    """Document, first line, end and 64-bit hash of each of the shortest runs."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some, rows = batch.slice(first, 500), []
                for at, text in enumerate(some.column(2).to_pylist()):
                    lines = line_chunks(text or "")
                    for start, end in shortest_runs([words for _, words in lines]):
                        run = "\n".join(line for line, _ in lines[start:end])
                        rows.append((at, start, end, xxhash.xxh3_64_intdigest(run.encode("utf-8", "surrogatepass")) - (1 << 63)))
                at, start, end, digest = (pa.array([row[k] for row in rows], pa.int64()) for k in range(4))
                yield pa.RecordBatch.from_arrays([some.column(0).take(at), some.column(1).take(at), start, end, digest], ["doc_key", "text_key", "start", "end", "digest"])

    return docs.select(*_key(), "text").mapInArrow(index, "doc_key string, text_key long, start long, end long, digest long")


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def covering_runs(runs: pd.Series) -> pd.Series:
    """``covering`` for the runs of each document."""
    return pd.Series([covering((x["start"], x["end"]) for x in own) for own in runs])


@F.pandas_udf(T.ArrayType(T.StringType()))
def chosen_chunks(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The given runs of lines."""
    return pd.Series([["\n".join(lines[x["start"] : x["end"]]) for x in own] for own, lines in zip(runs, (text.split("\n") for text in texts), strict=True)])


@F.pandas_udf(T.StringType())
def without_chunks(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without those runs of lines that equal, byte by byte, what is expected there.

    Blank lines between two removed lines go with them.
    """

    def rest(text: str | None, repeats) -> str | None:
        if text is None:
            return None
        lines, gone = line_chunks(text), set()
        for x in repeats:
            if "\n".join(line for line, _ in lines[x["start"] : x["end"]]) == x["chunk"]:
                gone.update(range(x["start"], x["end"]))
        kept, blank, after_gap = [], [], False
        for number, (line, words) in enumerate(lines):
            if number in gone:
                blank, after_gap = [], True
            elif after_gap and not words:
                blank.append(line)
            else:
                kept += [*blank, line]
                blank, after_gap = [], False
        return "\n".join(kept + blank)

    return pd.Series([rest(text, repeats) for text, repeats in zip(texts, removed, strict=True)], dtype=object)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left only where it occurs first.

    First is the smallest doc_id, as text, and there the earliest line. A document may lose
    all of its text; then an empty text stays. Null texts stay null. Rows that repeat a
    doc_id and its text share one outcome. ``n_chars``, where ``docs`` has it, is brought up
    to date; all other columns stay as they are.
    """
    digests = written(chunk_digests(docs), "chunks")
    place = F.struct("doc_key", "text_key", "start")
    repeated = written(digests.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("digest", "first"), "repeated-chunks")
    # A run that overlaps its first occurrence isn't a second one.
    overlaps = (F.col("first.doc_key") == F.col("doc_key")) & (F.col("first.text_key") == F.col("text_key")) & (F.col("start") - F.col("first.start") < F.col("end") - F.col("start"))
    later = digests.join(repeated, "digest").where(~overlaps).groupBy("doc_key", "text_key").agg(F.collect_set(F.struct("start", "end", "digest")).alias("runs"))
    fewest = F.transform(covering_runs("runs"), lambda k: F.get("runs", k))
    copies = written(later.select("doc_key", "text_key", F.explode(fewest).alias("run")).select("doc_key", "text_key", "run.*"), "copies")

    keyed = docs.select("*", F.struct(*_key()).alias("__key"))
    # The text of each first occurrence, which all others are compared with.
    lengths = copies.groupBy("digest").agg(F.max(F.col("end") - F.col("start")).alias("lines"))
    source = F.struct(F.col("first.doc_key"), F.col("first.text_key")).alias("__key")
    run = F.struct(F.col("first.start").alias("start"), (F.col("first.start") + F.col("lines")).alias("end"), "digest")
    wanted = repeated.join(lengths, "digest").groupBy(source).agg(F.collect_list(run).alias("wanted"))
    wanted = written(wanted, "wanted-chunks")
    sources = keyed.select("__key", "text").join(sized_lookup(wanted.select("__key")), "__key", "left_semi").join(wanted, "__key").withColumn("found", chosen_chunks("text", "wanted"))
    originals = written(sources.select(F.explode(F.arrays_zip(F.col("wanted.digest").alias("digest"), F.col("found").alias("chunk"))).alias("x")).select("x.*").distinct(), "originals")
    key = F.struct("doc_key", "text_key").alias("__key")
    removed = written(copies.join(originals, "digest").groupBy(key).agg(F.collect_list(F.struct("start", "end", "chunk")).alias("__removed")), "removed-chunks")
    # Only documents that lose lines move; the others stay where they are.
    affected = sized_lookup(removed.select("__key"))
    losing = keyed.join(affected, "__key", "left_semi").join(removed, "__key").withColumn("text", without_chunks("text", "__removed"))
    if "n_chars" in docs.columns:
        losing = losing.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return keyed.join(affected, "__key", "left_anti").select(*docs.columns).unionByName(losing.select(*docs.columns))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already has."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))
