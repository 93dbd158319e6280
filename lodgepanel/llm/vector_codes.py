"""Compressing vectors to a few bytes: the nearest entry of a small codebook for each part.

Codebooks are found by k-means on whole numbers, so results are exact and don't depend on how
rows are dealt to tasks. Comparing every part with every entry in each round would waste most
of the work. Each part therefore keeps its closest other entries in the order of lower bounds
on their distances, and one more bound for all entries beyond (adaptive bounds of Drake and
Hamerly). When the codebook moves, bounds shrink by as much as entries moved. Entries whose
bound still exceeds the distance to the present one can't be nearer; only the others are
compared, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepanel.llm.tables import read_table, written
from lodgepanel.workspace import sized_lookup

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
MOST_NEAR, LEAST_NEAR = 16, 4  # how many close entries each part keeps at first, and at least
SLICE = 512  # vectors searched together
LARGEST = 2**28  # components beyond would overflow the squared distances
SAFE = 1 - 1e-6  # bounds are kept in single precision, rounded down
SEARCHED = [("code", T.IntegerType()), ("errors", T.LongType()), ("compared", T.IntegerType()), ("near", T.IntegerType()), ("bound", T.FloatType())]


def squared_distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors, each part with each entry."""
    largest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    # Double precision is exact up to 2**53; otherwise whole numbers, which are slower.
    kind = "f8" if parts.shape[1] * (2 * int(largest)) ** 2 < 2**53 else "i8"
    x, c = parts.astype(kind), book.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype("i8")


def search_all(parts: np.ndarray, book: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry (ties: the first), the ``near`` next ones, and their bounds with the outer one."""
    distance = squared_distances(parts, book)
    code = distance.argmin(1)
    distance[np.arange(len(parts)), code] = -1
    order = np.argpartition(distance, min(near + 1, len(book) - 1), axis=1)[:, : near + 2]
    order = np.take_along_axis(order, np.take_along_axis(distance, order, 1).argsort(1), 1)[:, 1:]
    bound = np.sqrt(np.take_along_axis(distance, order, 1)) * SAFE
    if order.shape[1] <= near:  # no entry lies beyond the close ones
        bound = np.column_stack([bound, np.full(len(parts), np.inf)])
    return code, order[:, :near], bound


def search_near(
    parts: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, near: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``search_all`` after the entries moved by ``moved``, and how many entries each part needed.

    Arguments are those of the last search, for the codebook as it was.
    """
    width = near.shape[1]
    bound = np.column_stack([bound[:, :-1] - moved[near], bound[:, -1] - moved.max(initial=0)])
    own = ((parts - book[code]) ** 2).sum(1)
    open_ones = bound <= np.sqrt(own)[:, None] / SAFE
    beyond = open_ones[:, -1]
    needed = np.where(beyond, len(book), open_ones[:, :-1].sum(1))
    code, near = code.copy(), near.copy()

    rows = np.flatnonzero(~beyond & (needed > 0))
    if len(rows):
        entries = np.column_stack([code[rows], near[rows]])
        tested = np.column_stack([np.ones(len(rows), bool), open_ones[rows, :-1]])
        at, slot = np.nonzero(tested)
        exact = np.full(entries.shape, np.iinfo("i8").max)
        exact[at, slot] = ((parts[rows[at]] - book[entries[at, slot]]) ** 2).sum(1)
        least = exact.min(1)
        best = np.where(exact == least[:, None], entries, len(book)).min(1)
        # The compared ones have exact distances now, the others keep their bounds.
        kept = np.column_stack([np.zeros(len(rows)), bound[rows, :-1]])
        kept[at, slot] = np.sqrt(exact[at, slot]) * SAFE
        kept[entries == best[:, None]] = -np.inf
        order = kept.argsort(1, kind="stable")[:, 1:]
        code[rows] = best
        near[rows] = np.take_along_axis(entries, order, 1)
        bound[rows, :-1] = np.take_along_axis(kept, order, 1)
    rest = np.flatnonzero(~beyond & (needed == 0))
    order = bound[rest, :-1].argsort(1, kind="stable")
    near[rest], bound[rest, :-1] = np.take_along_axis(near[rest], order, 1), np.take_along_axis(bound[rest, :-1], order, 1)
    if beyond.any():
        code[beyond], near[beyond], bound[beyond] = search_all(parts[beyond], book, width)
    return code, near, bound, needed


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype="i4") * width, pa.array(values.reshape(-1), kind))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the components times SCALE, rounded down, of all usable vectors."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(F.col("embedding").isNotNull() & usable)
    return kept.select("vec_id", "label", scaled.cast("array<long>").alias("vector"))


def nearest_entries(state: DataFrame, books: np.ndarray, near: int, moved: np.ndarray | None = None) -> DataFrame:
    """``state`` with the nearest codebook entry of each part and its squared distance.

    ``near`` close entries are kept for the next round. ``moved`` tells how far each entry has
    moved since ``state`` was searched; without it, all entries are compared.
    """
    own = [state.schema[name] for name in ("vec_id", "label", "vector")]
    schema = T.StructType([*own, *(T.StructField(name, T.ArrayType(kind)) for name, kind in SEARCHED)])
    parts, width = books.shape[0], books.shape[2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, whole in ((at, batch) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            batch = whole.slice(start, SLICE)
            n, found = batch.num_rows, []
            vectors = _matrix(batch.column("vector"), n).reshape(n, parts, width)
            if moved is not None:
                codes = _matrix(batch.column("code"), n)
                close = _matrix(batch.column("near"), n).reshape(n, parts, -1)
                bound = _matrix(batch.column("bound"), n).reshape(n, parts, -1).astype("f8")
                # Entries no longer kept fall under the outer bound.
                close, bound = close[:, :, :near], np.dstack([bound[:, :, :near], bound[:, :, near:].min(2)])
            for k, book in enumerate(books):
                x = vectors[:, k]
                if moved is None:
                    best = (*search_all(x, book, near), np.full(n, len(book)))
                else:
                    best = search_near(x, book, moved[k], codes[:, k], close[:, k], bound[:, k])
                found.append((*best, ((x - book[best[0]]) ** 2).sum(1)))
            code, next_ones, bounds, compared, errors = (np.column_stack(x) for x in zip(*found, strict=True))
            bounds = np.nextafter(bounds.astype("f4"), np.float32(-np.inf))
            columns = [_lists(x, kind) for x, kind in zip((code, errors, compared, next_ones, bounds), (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float32()), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in own), *columns], schema.names)

    return state.mapInArrow(search, schema)


def part_sums(state: DataFrame, parts: int, width: int) -> DataFrame:
    """For each part and entry: rows that have it, entries they compared, and the sums of their parts."""
    names = ["part", "entry", "rows", "compared", *(f"s{k}" for k in range(width))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, ENTRIES, width + 2), "i8")
        for batch in (b for b in batches if b.num_rows):
            n = batch.num_rows
            vectors, codes, compared = (_matrix(batch.column(k), n) for k in range(3))
            for part in range(parts):
                values = np.column_stack([np.ones(n, "i8"), compared[:, part], vectors[:, part * width : (part + 1) * width]])
                order = codes[:, part].argsort(kind="stable")
                entry, first = np.unique(codes[order, part], return_index=True)
                sums[part, entry] += np.add.reduceat(values[order], first, axis=0)
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c.astype("i8")) for c in (part, entry, *sums[part, entry].T)], names)

    found = state.select("vector", "code", "compared").mapInArrow(add, ", ".join(f"{name} long" for name in names))
    return found.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:]))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) to read them with.

    ``vectors`` has vec_id, embedding and label. Vectors that are null or hold a null, NaN or
    infinite component are left out. Components become whole SCALE-ths. The codebook of each of
    PARTS equal parts starts as the vectors with the ENTRIES smallest vec_ids and is improved
    ROUNDS times; an entry that no vector is nearest to stays as it is. Returns vec_id, label,
    code (an entry number for each part) and errors (squared distances, in squared
    SCALE-ths). Rows that repeat a vec_id are coded like any others; other columns are left
    out; an empty table gives no codes and codebooks without entries. All vectors must have one
    length, a multiple of PARTS, and components below LARGEST / SCALE.
    """
    state = written(whole_vectors(vectors), "vectors")
    length = F.size("vector")
    shortest, longest, largest = state.agg(F.min(length), F.max(length), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if shortest is None:
        return state.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.array().cast("array<long>").alias("errors")), np.empty((PARTS, 0, 0), "i8")
    if shortest != longest or longest % PARTS or (largest or 0) >= LARGEST:
        raise ValueError(f"Vectors have {shortest} to {longest} components, up to {largest} / {SCALE}; one length in {PARTS} equal parts is needed, and less than {LARGEST} / {SCALE}")
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    width = longest // PARTS
    books = np.array([row.vector for row in first], "i8").reshape(-1, PARTS, width).swapaxes(0, 1).copy()
    near, moved = min(MOST_NEAR, books.shape[1] - 1), None
    for _ in range(ROUNDS):
        state = written(nearest_entries(state, books, near, moved), "coded-vectors")
        # At most PARTS x ENTRIES rows, whatever the number of vectors.
        sums = np.array([tuple(row) for row in part_sums(state, PARTS, width).collect()], "i8")
        part, entry, rows, compared = sums[:, :4].T
        before = books.copy()
        books[part, entry] = sums[:, 4:] // rows[:, None]
        moved = np.sqrt(((books - before) ** 2).sum(2)) / SAFE
        # As many as were compared on average, with room for those above it.
        near = min(near, max(LEAST_NEAR, int(2 * compared.sum() / rows.sum()) + 1))
    return written(nearest_entries(state, books, near, moved).select("vec_id", "label", "code", "errors"), "codes"), books


def restored_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``embedding``, the vectors that the codes stand for."""
    entries = F.lit((books / SCALE).tolist())
    pieces = F.transform("code", lambda entry, part: F.get(F.get(entries, part), entry))
    return codes.withColumn("embedding", F.flatten(pieces))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, x: total + x)
    coded = codes.select("vec_id", "label", F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"), error.alias("error"))
    labels = sized_lookup(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
