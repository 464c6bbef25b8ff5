"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

On unit vectors a high cosine is a short distance. Random projections, cut into
steps, put near vectors into the same bucket of at least one of several tables
with a chance that the settings fix; each pair found is then checked exactly.
Equal vectors count as one with a weight, and a large bucket is split into
blocks, so each task compares two blocks at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.groups import lowest_reached, runs, starts
from ledgerlens.llm.storage import saved, table

PROJECTIONS = 10
STEP = 7.5  # as a multiple of the longest distance that links
MISSED = 1e-4  # chance of missing a pair at the threshold
BLOCK = 1000
SEED = 20


def tables_needed(projections: int = PROJECTIONS, step: float = STEP, missed: float = MISSED) -> int:
    """Tables so that a pair at the longest distance shares no bucket with chance ``missed``."""
    beyond = math.erfc(step / math.sqrt(2))
    same = 1 - beyond - 2 / (math.sqrt(2 * math.pi) * step) * (1 - math.exp(-(step**2) / 2))
    return math.ceil(math.log(missed) / math.log(1 - same**projections))


def _unit(values: pa.Array, size: int) -> np.ndarray:
    found = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def buckets(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vectors`` (node, label, embedding) with ``keys``, the bucket in each table."""
    count = tables_needed()
    width = STEP * math.sqrt(2 - 2 * cosine)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            sizes = batch.column("size").to_numpy()
            keys = np.zeros((len(batch), count), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = _unit(batch.column("embedding").take(pa.array(rows)), int(size))
                drawn = np.random.default_rng([SEED, int(size)])
                plane = drawn.standard_normal((int(size), count * PROJECTIONS))
                cut = np.floor(unit @ plane / width + drawn.random(count * PROJECTIONS)).astype(np.int64)
                odd = drawn.integers(1, 2**62, (count, PROJECTIONS)) * 2 + 1
                with np.errstate(over="ignore"):
                    keys[rows] = (cut.reshape(len(rows), count, PROJECTIONS) * odd).sum(axis=2)
            steps = np.arange(0, keys.size + 1, count, dtype=np.int32)
            yield batch.append_column("keys", pa.ListArray.from_arrays(steps, keys.ravel()))

    return vectors.mapInArrow(run, vectors.schema.simpleString()[7:-1] + ",keys:array<bigint>")


def _compare(found: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each run of (place, x, y): each vector's new links, and the smallest node it is connected to."""
    keys = ["place", "x", "y"]
    for rows in runs(found, keys):
        bounds = starts(rows, keys)
        out: dict[str, list[np.ndarray]] = {"u": [], "v": [], "n": []}
        embeddings = rows.column("embedding").combine_chunks()
        every = rows.column("keys").combine_chunks()
        size = rows.column("size").to_numpy()
        node, weight, block, at = (rows.column(c).to_numpy() for c in ("node", "weight", "block", "at"))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a < 2:
                continue
            unit = _unit(embeddings.slice(a, b - a), int(size[a]))
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            same = block[a:b]
            if len(np.unique(same)) > 1:
                near &= same[:, None] != same  # each block meets itself in a run of its own
            if not near.any():
                continue
            hashed = every.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            first = near.copy()
            for k in range(int(at[a])):
                first &= hashed[:, None, k] != hashed[:, k]  # pairs that an earlier table counted
            linked = near.any(axis=1)
            out["u"].append(node[a:b][linked])
            out["v"].append(lowest_reached(near, node[a:b])[linked])
            out["n"].append((first @ weight[a:b])[linked])
        if out["u"]:
            yield pa.RecordBatch.from_pydict({k: np.concatenate(v).astype(np.int64) for k, v in out.items()})


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Each row of ``vectors`` (``vec_id``, ``embedding``, ``label``) with its links and component.

    Rows link when their labels are equal and not null and their cosine, in
    double precision, is at least ``cosine``. A vector that is null, empty or
    zero, or that holds a null, an infinity or not-a-number, links with nothing,
    nor do vectors of different lengths. Rows that repeat an id are rows of
    their own. ``kept`` marks the row with the smallest id of each component.
    """
    values = F.col("embedding").cast("array<double>")
    fine = F.size(values) > 0
    fine &= F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fine &= F.exists(values, lambda v: v != 0) & F.col("label").isNotNull()
    node = F.when(fine, F.xxhash64("label", F.transform(values, lambda v: v + F.lit(0.0))))
    rows = saved(vectors.select("vec_id", "label", values.alias("embedding"), node.alias("node")), "vectors")
    equal = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding"), F.size(F.first("embedding")).cast("long").alias("size"),
    )
    hashed = saved(buckets(equal, cosine), "buckets")
    placed = hashed.select("node", "label", "size", F.posexplode("keys").alias("at", "key"))
    placed = placed.select("node", "at", F.xxhash64("label", "size", "at", "key").alias("place"))
    full = placed.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    full = saved(full.select("place", F.ceil(F.col("n") / BLOCK).alias("blocks")), "full_buckets")
    dealt = placed.join(full, "place").withColumn("block", F.pmod(F.xxhash64("node", F.lit(SEED)), "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("place", "node", "at", "block", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"))
    met = dealt.join(hashed.select("node", "weight", "size", "embedding", "keys"), "node")
    met = met.repartition("place", "x", "y").sortWithinPartitions("place", "x", "y")
    links = saved(met.mapInArrow(lambda found: _compare(found, cosine), "u long, v long, n long"), "links")

    counts = links.groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("others"))
    known = hashed.select("node", "vec_id", "weight").join(counts, "node", "left")
    known = known.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = saved(known, "known")
    lowest = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    known = known.join(lowest, "root").select(
        "node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    result = rows.select("vec_id", "node").join(saved(known, "classes"), "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of a label."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
