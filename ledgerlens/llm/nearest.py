"""Nearest neighbours by cosine through small-world graphs, one for each shard of the vectors.

Vectors are dealt to shards of bounded size by their hash, each shard becomes
one row of flat arrays, and every query searches every shard; the shards'
answers are then merged. The graph only proposes vectors: their cosines are
computed anew in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.groups import runs, starts
from ledgerlens.llm.small_world import BEAM, build, nearest
from ledgerlens.llm.storage import saved, table

SHARD = 8192  # vectors, about
QUERIES = 4096  # searched together, about


def _unit(flat: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, each divided by its largest component so that no square overflows, and scaled to length one."""
    rows = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows, (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` in double precision, its ``size`` and hash ``node``, of vectors that have a direction."""
    values = F.transform(F.col("embedding").cast("array<double>"), lambda v: v + F.lit(0.0))  # no negative zero
    fine = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fine &= F.exists(values, lambda v: v != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
    return rows.withColumn("size", F.size("embedding")).withColumn("node", F.xxhash64("embedding"))


def graphs(vectors: DataFrame, shard_rows: int = SHARD, most_equal: int = 6) -> DataFrame:
    """One row for each shard of ``vectors`` (from ``usable``): its vectors, their ids and its graph.

    Equal vectors stand in the graph once, with their ``most_equal`` smallest ids.
    """
    among = Window.partitionBy("size", "node").orderBy("vec_id")
    least = vectors.dropDuplicates(["size", "node", "vec_id"])
    least = least.withColumn("place", F.row_number().over(among)).where(F.col("place") <= most_equal)
    ids = F.array_sort(F.collect_list("vec_id")).alias("ids")
    once = saved(least.groupBy("size", "node").agg(ids, F.first("embedding").alias("embedding")), "distinct_vectors")
    shards = max(1, -(-once.count() // shard_rows))
    dealt = once.withColumn("shard", F.pmod("node", F.lit(shards)))

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["size", "shard"]
        for rows in runs(found, keys):
            bounds = starts(rows, keys)
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = rows.slice(a, b - a).combine_chunks()
                flat = own.column("embedding").combine_chunks().flatten()
                layers = build(_unit(flat, own.column("size")[0].as_py())[1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "size": own.column("size")[:1].combine_chunks(),
                        "shard": own.column("shard")[:1].combine_chunks(),
                        "ids": pa.ListArray.from_arrays([0, b - a], own.column("ids").combine_chunks()),
                        "embedding": pa.ListArray.from_arrays([0, len(flat)], flat),
                        "layers": pa.array([[x[:-1].ravel().astype(np.int32) for x in layers]], pa.list_(pa.list_(pa.int32()))),
                    }
                )

    columns = "size int, shard long, ids array<array<long>>, embedding array<double>, layers array<array<int>>"
    dealt = dealt.repartition("size", "shard").sortWithinPartitions("size", "shard", "node")
    return saved(dealt.mapInArrow(run, columns), "graphs")


def _search(graph: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    """The ``k`` nearest vectors of a shard for each of a block of queries, with their ids."""
    if not graph.num_rows or not queries.num_rows:
        kinds = [("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]
        return pa.schema(kinds).empty_table()
    size = graph.column("size")[0].as_py()
    own, unit = _unit(graph.column("embedding").combine_chunks().flatten(), size)
    width = len(graph.column("layers")[0][0]) // len(own)
    layers = []
    for layer in graph.column("layers")[0]:
        lines = layer.values.to_numpy().reshape(-1, width).astype(np.int64)
        layers.append(np.concatenate([lines, np.full((1, width), -1)]))
    asked, asked_unit = _unit(queries.column("embedding").combine_chunks().flatten(), size)
    found = nearest(unit, layers, asked_unit, beam)
    row, column = np.nonzero(found >= 0)
    near = found[row, column]
    lengths = np.linalg.norm(asked, axis=1)[row] * np.linalg.norm(own, axis=1)[near]
    score = np.full(found.shape, -np.inf)
    score[row, column] = np.einsum("pd,pd->p", asked[row], own[near]) / lengths
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
    found, score = np.take_along_axis(found, best, 1).ravel(), np.take_along_axis(score, best, 1).ravel()
    real = found >= 0
    ids = queries.column("vec_id").to_numpy()
    return pa.table(
        {
            "query_id": np.repeat(ids, best.shape[1])[real],
            "ids": graph.column("ids")[0].values.take(pa.array(found[real])),
            "score": score[real],
        }
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM, shard_rows: int = SHARD) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``. The nearest stand first, ties
    by the smaller id; a query's own id is never its neighbour, and where fewer
    than ``k`` others exist all are returned. The search is approximate: a wider
    ``beam`` misses fewer. Vectors that are null, empty or zero, or that hold a
    null, an infinity or not-a-number, take no part, nor do rows without id.
    Vectors of different lengths never meet. Rows that repeat an id and a vector
    count once; an id with several vectors is as near as its nearest one.
    """
    index = graphs(usable(vectors), shard_rows, k + 1)
    asked = saved(usable(queries).dropDuplicates(["vec_id", "size", "node"]), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", "node"), F.lit(blocks)))
    asked = asked.join(index.select("size", "shard"), "size")
    asked = asked.toDF(*asked.columns)  # columns of its own, as the graphs join in once more
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["size", "shard", "block"]
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        lambda graph, some: _search(graph, some, k + 1, max(beam, k + 1)), "query_id long, ids array<long>, score double"
    )
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
