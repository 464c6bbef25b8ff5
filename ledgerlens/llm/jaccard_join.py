"""Exact similarity join on word shingles through a token-group matrix.

Texts with the same shingles count as one class. Classes that agree on many
min-hashes with a common leader form a group. Members of a group are compared
in blocks, each pair of blocks in one task that returns one row for each linked
member, so that a large family of near copies never becomes a table of pairs.
A matrix then holds each group's shingles. A class can only link to another
group if it holds enough of that group's shingles: the matrix bounds that
overlap from a class's rarest shingles alone, and only groups that qualify are
opened to compare members exactly.

Two classes can only miss each other if they agree in none of the min-hash
bands; at the threshold that happens to one pair in 10**8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.groups import lowest_reached, runs, starts
from ledgerlens.llm.storage import saved, table
from ledgerlens.llm.words import batches, mix, shingle_hashes, word_hashes

MISSED = 1e-8
ALIKE = 3  # a class joins a leader's group if they agree in one of so many bands
BLOCK_CLASSES = 500
BLOCK_SHINGLES = 1 << 20  # 8 MB of shingles
WIDTH = 4096


def _bands(percent: int) -> int:
    """Bands of two min-hashes each, so that a pair at the threshold misses all with chance ``MISSED``."""
    return int(np.ceil(np.log(MISSED) / np.log(1 - (percent / 100) ** 2)))


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and their bounds."""
    shingles, bounds = shingle_hashes(*word_hashes(batch.column("text")), size)
    found = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate([*found, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in found])])


def _class_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An id for each set of shingles: equal for equal sets. Empty sets have 0."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens, 3))])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + mix(sizes, 4), 5), np.uint64(0)).view(np.int64)


def describe(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """For each row its number of distinct shingles, the id of its class and the class's band keys."""
    factors = mix(np.arange(2 * bands, dtype=np.uint64), 6) | np.uint64(1)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found, "text"):
            tokens, bounds = _sets(batch, size)
            sizes = np.diff(bounds)
            keys = np.zeros((len(sizes), bands), np.uint64)
            filled = np.flatnonzero(sizes)
            if len(filled):
                with np.errstate(over="ignore"):
                    lows = [np.minimum.reduceat(tokens * factor, bounds[filled]) for factor in factors]
                for k in range(bands):
                    keys[filled, k] = mix(mix(lows[2 * k], k) ^ lows[2 * k + 1], k)
            steps = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(_class_ids(tokens, bounds)),
                 pa.ListArray.from_arrays(steps, keys.ravel().view(np.int64))],
                names=["doc_id", "n", "class", "bands"],
            )

    schema = "doc_id long, n long, class long, bands array<long>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``class`` and its ``tokens``: sorted distinct shingles as 64-bit integers in binary."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found, "text"):
            tokens, bounds = _sets(batch, size)
            data = pa.py_buffer(tokens.tobytes())
            sets = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(bounds * 8), data])
            yield pa.RecordBatch.from_arrays(
                [pa.array(_class_ids(tokens, bounds)), sets.cast(pa.binary())], names=["class", "tokens"]
            )

    return docs.select("text").mapInArrow(run, "class long, tokens binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose sets have ``100 * intersection >= percent * union``."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            keep = []
            for k, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(a) + len(b) - common):
                    keep.append(k)
            yield batch.select(["u", "v"]).take(pa.array(keep, pa.int64()))

    sided = pairs.join(sets.select(F.col("class").alias("u"), F.col("tokens").alias("a")), "u")
    sided = sided.join(sets.select(F.col("class").alias("v"), F.col("tokens").alias("b")), "v")
    return sided.select("u", "v", "a", "b").mapInArrow(run, "u long, v long")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share, by products of a 0/1 matrix, some columns at a time."""
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = held[column] > 1
    row, column = row[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, [first, first + WIDTH])
        part = np.zeros((len(sets), min(WIDTH, int(column[-1]) + 1 - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        out += part @ part.T
    return out


def _compare_blocks(found: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each run of (group, x, y) its linked classes, each with the smallest class that its links lead to."""
    keys = ["group", "x", "y"]
    for rows in runs(found, keys):
        bounds = starts(rows, keys)
        nodes, tokens = rows.column("class").to_numpy(), rows.column("tokens")
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a < 2:
                continue
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tokens.slice(a, b - a)]
            sizes = np.array([len(x) for x in sets])
            common = _common(sets)
            near = 100 * common >= percent * (sizes[:, None] + sizes - common)
            np.fill_diagonal(near, False)
            linked = near.any(axis=1)
            lowest = lowest_reached(near, nodes[a:b])
            yield pa.RecordBatch.from_pydict({"u": nodes[a:b][linked], "v": lowest[linked]})


def group_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect what is similar within each group of ``members`` (class, n, group).

    A group is cut into blocks by its number of classes and of shingles, and each two blocks meet once.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_CLASSES, F.sum("n") / BLOCK_SHINGLES))
    full = members.groupBy("group").agg(F.count(F.lit(1)).alias("classes"), blocks.alias("blocks"))
    full = saved(full.where("classes > 1").select("group", "blocks"), "full_groups")
    dealt = members.join(full, "group").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("class", "group", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"))
    met = dealt.join(sets, "class").repartition("group", "x", "y").sortWithinPartitions("group", "x", "y")
    return met.mapInArrow(lambda found: _compare_blocks(found, percent), "u long, v long")


def _regrouped(grouped: DataFrame, keyed: DataFrame, bands: int) -> DataFrame:
    """``grouped`` (class, n, group) with groups joined that belong to one family of near copies.

    A large family has many leaders, so its classes first fall into several groups.
    A group joins the smallest one that holds the keys of one of its classes in enough
    bands. As groups grow they hold more keys; it ends when none joins another.
    """
    while True:
        held = keyed.join(grouped, "class").select("class", "key", "group")
        least = held.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first <> last")
        met = held.join(least.select("key", "first"), "key").where("group <> first")
        met = met.groupBy("class", "group", "first").agg(F.count(F.lit(1)).alias("bands"))
        joins = saved(met.where(F.col("bands") * ALIKE >= bands).select(F.col("group").alias("u"), F.col("first").alias("v")).distinct(), "joins")
        if joins.isEmpty():
            return grouped
        roots = components(joins).withColumnRenamed("node", "group")
        grouped = grouped.join(roots, "group", "left").select("class", "n", F.coalesce("root", "group").alias("group"))
        grouped = saved(grouped, "grouped")


def _numbers(tokens: pa.Array) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 8 for x in tokens])]).astype(np.int32)
    data = b"".join(x.as_buffer() for x in tokens)
    return pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(data, np.int64)))


def _matrix_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (class, n, group, tokens) of different groups that the matrix cannot rule out.

    With sizes n and m, a pair links only if it shares ``percent / (100 + percent) * (n + m)``
    shingles. In a common order, a class whose first shared shingle is at place i shares n - i at most.
    """
    p, q = percent, 100 + percent

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            yield batch.drop_columns(["tokens"]).append_column("list", _numbers(batch.column("tokens")))

    listed = members.mapInArrow(run, "class long, n long, group long, list array<long>")
    held = listed.select("class", "n", "group", F.explode("list").alias("token"))
    # Shingles of one group only cannot link two groups; they come first in the order, then the rarest.
    shared = held.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.min("group").alias("g"), F.max("group").alias("h"))
    shared = saved(shared.where("g <> h").select("token", "df"), "shared_shingles")
    ordered = held.join(shared, "token").groupBy("class", "n", "group").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("list")
    )
    # A partner has at least percent of n shingles, which limits the places that can matter.
    last = F.floor((F.col("n") * (q - p) - F.col("n") * p * p / 100) / q + 1e-6).cast("int")
    first = ordered.withColumn("alone", (F.col("n") - F.size("list")).cast("int"))
    first = first.withColumn("list", F.slice("list", F.lit(1), F.greatest(F.lit(0), last - F.col("alone") + 1)))
    first = first.select("class", "n", "group", "alone", F.posexplode("list"))
    first = saved(
        first.select("class", "n", "group", F.col("col.token").alias("token"), (F.col("alone") + F.col("pos")).alias("i")),
        "first_shingles",
    )
    room = F.col("n") * (q - p) - F.col("i") * q
    matrix = first.groupBy("token", F.col("group").alias("other")).agg(F.min("n").alias("least"), F.max(room).alias("room"))
    qualify = first.withColumn("own", room).join(matrix, "token").where(
        (F.col("group") < F.col("other")) & (F.col("own") >= p * F.col("least")) & (F.col("room") >= p * F.col("n"))
    )
    opened = first.select("token", F.col("group").alias("other"), F.col("class").alias("v"), F.col("n").alias("m"), room.alias("own_v"))
    pairs = qualify.select("token", "other", F.col("class").alias("u"), "n", "own").join(opened, ["token", "other"])
    return pairs.where((F.col("own") >= p * F.col("m")) & (F.col("own_v") >= p * F.col("n"))).select("u", "v").distinct()


def shingle_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with ``n_shingles`` and its ``component_id``.

    Rows link when ``100 * intersection >= percent * union`` of their sets of
    ``size``-word shingles; ``component_id`` is the smallest ``doc_id`` that
    links lead to. A text without words, or null, links with nothing.
    Rows that repeat an id are rows of their own.
    """
    described = saved(describe(docs, size, _bands(percent)), "described")
    classes = described.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
    classes = saved(classes, "classes")
    # Two different sets reach the threshold only if the larger has 100 / (100 - percent) shingles.
    keyed = described.where(F.col("n") >= 100 // (100 - percent) - 1).join(classes.select("class", "doc_id"), ["class", "doc_id"])
    keyed = keyed.select("class", F.explode(F.array_distinct("bands")).alias("key")).distinct()
    keyed = saved(keyed, "bands")
    led = keyed.groupBy("key").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader <> last")
    led = saved(led.select("key", "leader"), "leaders")
    tried = keyed.join(led, "key").groupBy("class", "leader").agg(F.count(F.lit(1)).alias("bands"))
    tried = saved(tried, "tried")
    # The leader with most bands in common; leaders have smaller ids than their classes, so this makes trees.
    alike = tried.where((F.col("class") != F.col("leader")) & (F.col("bands") * ALIKE >= _bands(percent)))
    best = alike.groupBy("class").agg(F.max(F.struct("bands", "leader")).alias("best"))
    groups = saved(components(best.select(F.col("class").alias("u"), F.col("best.leader").alias("v"))), "groups")

    active = classes.join(tried.select("class").distinct(), "class").select("doc_id", F.col("class").alias("wanted"))
    texts = docs.select("doc_id", "text").join(active.select("doc_id").distinct(), "doc_id")
    sets = shingle_sets(texts, size).join(active.select(F.col("wanted").alias("class")), "class").dropDuplicates(["class"])
    sets = saved(sets, "sets")

    grouped = tried.select("class").distinct().join(groups.withColumnRenamed("node", "class"), "class", "left")
    grouped = grouped.select("class", F.coalesce("root", "class").alias("group"))
    grouped = saved(grouped.join(classes.select("class", "n"), "class").select("class", "n", "group"), "grouped")
    grouped = _regrouped(grouped, keyed, _bands(percent))
    links = saved(group_links(grouped, sets, percent), "links")
    # Only bands that hold several groups can hide another link.
    banded = keyed.join(led, "key").join(grouped, "class")
    mixed = banded.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h").select("key")
    still = banded.join(saved(mixed, "mixed_bands"), "key").select("class", "n", "group").distinct()
    members = still.join(sets, "class").select("class", "n", "group", "tokens")
    more = similar_pairs(_matrix_pairs(members, percent), sets, percent)
    roots = components(links.unionByName(more))

    known = described.select("doc_id", "n", "class").join(roots.withColumnRenamed("node", "class"), "class", "left")
    known = known.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "class")))
    lowest = classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
    lowest = lowest.groupBy(F.coalesce("root", "class").alias("root")).agg(F.min("doc_id").alias("component_id"))
    result = known.join(saved(lowest, "lowest"), "root", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as components."""
    return shingle_components(table(spark, tables_dir, "documents"), size=3, percent=90)
