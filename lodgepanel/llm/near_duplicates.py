"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets that are similar enough differ in at most H shingles, and H follows from their
sizes. Shingles are hashed into segments, more of them than H, so at least one segment holds
the same shingles in both sets. Documents that share the content of a segment are candidates.

* Sizes fall into bands; a set is cut up for its own band and, where a larger partner can lie
  there, for the next.
* Small sets, and sets that leave many segments empty, get half as many segments and list each
  one's content also with any one shingle left out: then a segment may differ by one. It costs
  more entries, so it is used where full segments would be too small to tell texts apart.
* A band has more segments than the pigeonhole needs, so more of them agree than one. How many
  sets have each segment is counted over the corpus, and every set then leaves out as many of
  its most frequent segments as it can afford. Of the segments two similar sets share, the
  rarest always stays in both.
* Sets with equal content are one node, however many documents have it.

Candidates are compared exactly. In each round, members of a bucket are held against one of
them, another one each time, which joins most groups cheaply. Only pairs that this leaves in
different groups are compared with each other. Parity bitmaps rule out most pairs that differ
too much before their texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgepanel.llm.components import connected_components
from lodgepanel.llm.tables import read_table, written
from lodgepanel.workspace import sized_lookup

BITMAP = 32  # words of 64 bits
ROUNDS = 3  # of comparisons with one member of each bucket; changes the cost, not the result
FEW_DIFFERENCES = 6  # up to here, bands use one-deletion neighbourhoods for all sets
LEFT_OUT = 16  # one segment more for so many allowed differences, to leave frequent ones out


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; without words there is none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), "u8", len(found))
    runs = max(1, len(found) - words + 1)
    sums = np.full(runs, min(len(found), words), "u8")
    for k in range(min(len(found), words)):
        sums = mixed(sums + hashes[k : k + runs])
    return np.unique(sums)


def band_starts(percent: int, largest: int) -> list[int]:
    """First set size of each band; a partner of a larger size lies in the same or the next band.

    Bands span the allowed ratio of sizes twice, so that about half of all sets have no larger
    partner in the next band and need no keys for it.
    """
    starts = [1]
    while starts[-1] <= largest:
        starts.append((starts[-1] * 100 // percent) * 100 // percent + 1)
    return starts


def _segment(items: np.ndarray, n: int) -> np.ndarray:
    return (((items >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype("i8")


def signatures(items: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar but different sets share at least one, and their allowances.

    Keys with an equal allowance a over 1 form a family: two sets still share a key if each
    leaves out the first a // 2 of the family, in an order of keys that is the same for all sets.
    """
    size, keys, allowed = len(items), [], []
    starts = band_starts(percent, size * 100 // percent)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    for band in range(own, own + 1 + (size * 100 // percent >= starts[own + 1])):
        most = 2 * (starts[band + 1] - 1) * (100 - percent) // (100 + percent)
        if not most:
            continue  # sets this small are similar only if they are equal
        label = np.uint64(band << 40)
        close = most <= FEW_DIFFERENCES
        if not close:
            # Enough spare segments for those that even the smallest sets of the band leave empty.
            empty = (most + 1) * np.exp(-starts[band] * percent / 100 / (most + 1))
            spare = int(empty + 4 * np.sqrt(empty)) + 1 + most // LEFT_OUT
            n = most + 1 + spare
            place = _segment(items, n)
            sums = np.zeros(n, "u8")
            np.add.at(sums, place, items)
            full = np.flatnonzero(sums)
            keys.append(mixed(sums[full] ^ mixed(label + full.astype("u8"))))
            # At least 1 + spare segments agree. Empty ones among them have no key.
            left = spare - (n - len(full))
            allowed.append(np.full(len(full), 2 * max(left, 0) + band % 2))
            close = left < 0
        if close:
            n = most // 2 + 1
            place = _segment(items, n)
            sums = np.zeros(n, "u8")
            np.add.at(sums, place, items)
            salt = mixed(label + np.uint64(1 << 36) + np.arange(n, dtype="u8"))
            keys += [mixed(sums ^ salt), mixed((sums[place] - items) ^ salt[place])]
            allowed.append(np.zeros(n + len(items), "i8"))
    if not keys:
        return np.empty(0, "u8"), np.empty(0, "i8")
    found, at = np.unique(np.concatenate(keys), return_index=True)
    return found, np.concatenate(allowed)[at]


def parity_bitmap(items: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of items falls on it.

    Two bitmaps differ in no more bits than their sets differ in items.
    """
    odd = np.bincount((items & np.uint64(64 * BITMAP - 1)).astype("i8"), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype("u1"), bitorder="little").view("<i8")


def node_of(items: np.ndarray) -> int | None:
    """The identity of a set: a hash of its sorted items."""
    return int(np.array([xxhash.xxh3_64_intdigest(items.tobytes())], "u8").view("i8")[0]) if len(items) else None


def shingle_nodes(docs: DataFrame, words: int, *carried: str) -> DataFrame:
    """doc_id, number of shingles, node and bitmap of each document, and the ``carried`` long columns."""
    bits = [f"bits{k}" for k in range(BITMAP)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                sets = [shingle_set(text, words) for text in some.column(1).to_pylist()]
                maps = np.array([parity_bitmap(s) for s in sets], "i8").reshape(-1, BITMAP)
                columns = [some.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(node_of, sets), pa.int64()), *(pa.array(m) for m in maps.T.copy())]
                yield pa.RecordBatch.from_arrays([*columns, *some.columns[2:]], ["doc_id", "n_shingles", "node", *bits, *carried])

    schema = "doc_id long, n_shingles long, node long, " + ", ".join(f"{b} long" for b in (*bits, *carried))
    return docs.select(F.col("doc_id").cast("long"), "text", *carried).mapInArrow(describe, schema)


def candidate_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key``, ``node`` and allowance of every signature; each task lists a node once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                keys, allowed, nodes = [np.empty(0, "u8")], [np.empty(0, "i8")], [np.empty(0, "i8")]
                for text in batch.column(0).slice(at, 100).to_pylist():
                    items = shingle_set(text, words)
                    node = node_of(items)
                    if node is not None and node not in seen:
                        seen.add(node)
                        found = signatures(items, percent)
                        keys.append(found[0])
                        allowed.append(found[1])
                        nodes.append(np.full(len(found[0]), node))
                columns = [np.concatenate(keys).view("i8"), np.concatenate(nodes).astype("i8"), np.concatenate(allowed).astype("i2")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "allowed"])

    return docs.select("text").mapInArrow(index, "key long, node long, allowed short")


def shared_buckets(keys: DataFrame) -> DataFrame:
    """``key`` and ``node`` of all buckets with several nodes that similar sets need.

    Every set leaves out its most frequent segments as its allowance permits. Buckets with the
    same nodes become one.
    """
    bucket = Window.partitionBy("key")
    several = {"least": F.min("node").over(bucket), "most": F.max("node").over(bucket)}
    # The largest shuffle: it carries nothing but keys, nodes and allowances.
    found = keys.withColumns({**several, "size": F.count("node").over(bucket)}).where("least != most")
    found = written(found.select("key", "node", "allowed", "size").distinct(), "shared-keys")
    frequent_first = Window.partitionBy("node", "allowed").orderBy(F.desc("size"), "key")
    kept = found.withColumn("place", F.row_number().over(frequent_first)).where("place > allowed div 2")
    nodes = {"members": F.sum(F.xxhash64("node").cast("decimal(20,0)")).over(bucket)}
    kept = kept.withColumns({**several, **nodes}).where("least != most")
    return kept.select(F.xxhash64("members").alias("key"), "node").distinct()


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of a pair, columns of x and y, allow the similarity."""
    differ = sum((F.bit_count(F.col(f"x.bits{k}").bitwiseXOR(F.col(f"y.bits{k}"))) for k in range(BITMAP)), F.lit(0))
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * differ <= (100 - percent) * (x + y))


def verified_links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs a, b of nodes whose sets are similar enough, compared item by item."""
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = sized_lookup(nodes.join(involved, "node").select("node", "least_doc"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [shingle_set(text, words) for text in batch.column(1).slice(at, 500).to_pylist()]
                offsets = np.cumsum([0, *map(len, sets)]).astype("i4")
                items = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view("i8"))
                same = [node_of(s) == node for s, node in zip(sets, batch.column(0).slice(at, 500).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 500), items], ["node", "items"]).filter(pa.array(same))

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("least_doc"))).select("node", "text")
    sets = written(texts.mapInArrow(unpack, "node long, items array<long>"), "sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def joined_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups after more links; a group's members are linked with its root."""
    return connected_components(links if groups is None else links.union(groups.select("node", "root")))


def still_apart(buckets: DataFrame, groups: DataFrame, several: dict[str, Column]) -> DataFrame:
    """Buckets with members of different groups, under their present roots."""
    now = buckets.drop("root").join(groups, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    return written(now.withColumns(several).where("least != most").drop("least", "most"), "open-buckets")


def grouped_nodes(described: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """node, root and component_id of all nodes that stand for several rows or are linked.

    ``described`` holds the ``shingle_nodes`` of ``docs``. Nodes of one group share their root.
    """
    bits = [f"bits{k}" for k in range(BITMAP)]
    nodes = written(
        described.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.min("doc_id").alias("least_doc"), F.count(F.lit(1)).alias("docs"), *(F.first(c).alias(c) for c in ("n_shingles", *bits))
        ), "nodes",
    )
    bucket = Window.partitionBy("key")
    open_ones = written(shared_buckets(candidate_keys(docs, words, percent)), "buckets").withColumn("root", F.col("node"))
    several = {"least": F.min("root").over(bucket), "most": F.max("root").over(bucket)}

    traits = nodes.select("node", "n_shingles", *bits)
    groups = None
    for turn in range(ROUNDS):
        one = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")).over(bucket)
        pairs = open_ones.withColumn("one", one).where("root != one.root").select(F.least("node", "one.node").alias("a"), F.greatest("node", "one.node").alias("b")).distinct()
        pairs = pairs.join(traits.alias("x"), F.col("a") == F.col("x.node")).join(traits.alias("y"), F.col("b") == F.col("y.node"))
        links = written(verified_links(written(pairs.where(_may_link(percent)).select("a", "b"), "pairs"), docs, nodes, words, percent), "verified")
        groups = joined_groups(groups, links)
        open_ones = still_apart(open_ones, groups, several)

    x, y = (open_ones.join(traits, "node").alias(name) for name in "xy")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
    rest = x.join(y, apart & _may_link(percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    groups = joined_groups(groups, verified_links(written(rest, "pairs"), docs, nodes, words, percent))

    root = F.coalesce("root", "node")
    member = nodes.join(groups, "node", "left").where("docs > 1 or root is not null").select("node", "least_doc", root.alias("root"))
    roots = groups.select("root").distinct().join(nodes, F.col("root") == F.col("node")).select("node", "least_doc", "root")
    member = written(member.unionByName(roots).distinct(), "members")
    smallest = member.groupBy("root").agg(F.min("least_doc").alias("component_id"))
    return written(member.join(smallest, "root").select("node", "root", "component_id"), "components")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over similar texts.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` hundredths or more. Texts that are null or have no word are linked with
    nothing. Rows that repeat a doc_id give a row each; rows without a doc_id can't name their group.
    Other columns of ``docs`` are left out.
    """
    described = written(shingle_nodes(docs, words), "shingle-nodes")
    named = grouped_nodes(described, docs, words, percent).drop("root")
    return described.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicate_groups`` finds.

    The row with the smallest doc_id stays; one without a doc_id only if the whole group has
    none. Rows are told apart by doc_id and text, so a doc_id may repeat or be null. Of rows
    that agree in both, any one stays. Texts without a word all stay.
    """
    keyed = docs.withColumns({"__id": F.col("doc_id").cast("long"), "__text": F.xxhash64("text")})
    described = written(shingle_nodes(keyed, words, "__text"), "shingle-nodes")
    keys = described.join(grouped_nodes(described, docs, words, percent), "node").groupBy("root", "doc_id", "__text").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__text")
    keys = written(keys, "grouped-rows")
    first = keys.groupBy("root").agg(F.min(order).alias("first"))
    chosen = keys.join(first, "root").select(F.col("doc_id").alias("id"), F.col("__text").alias("hash"), "rows", order.eqNullSafe(F.col("first")).alias("stays"))
    chosen = written(chosen.where("rows > 1 or not stays"), "repeated-rows")
    same = F.col("__id").eqNullSafe(F.col("id")) & (F.col("__text") == F.col("hash"))
    single = keyed.join(chosen, same, "left_anti")
    one = keyed.join(chosen.where("stays"), same, "left_semi").dropDuplicates(["__id", "__text"])
    return single.unionByName(one).select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that agree in 85 percent of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
