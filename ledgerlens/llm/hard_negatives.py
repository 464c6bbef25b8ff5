"""Hard negatives for contrastive training: close rows of another label, but not too close.

For each anchor, the rows of its own label with the highest scores are its
positives. A hard negative of a positive has another label and a score within a
share of that positive's score. These windows overlap, so their upper limits
cut the scores into disjoint slots. Each block of rows keeps the best few of
every slot, as does each later combination, and a positive's answer is the best
of its own slot and those below it.

Anchors meet all rows in blocks: a matrix product gives the scores of a block of
anchors with a block of rows, and only a few rows for each anchor leave the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved

ANCHORS = 1024  # in a block, about
ROWS = 8192
EXACT = 2.0**52  # sums of products of whole numbers below it are exact in double precision


def quantised(vectors: DataFrame, steps: int) -> DataFrame:
    """The rows that take part, with components as whole numbers of ``1 / steps`` and a number for each ``row``."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * steps).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), whole.alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v)
    return rows.where(square < EXACT).select(
        "*", F.size("embedding").alias("size"), F.monotonically_increasing_id().alias("row")
    )


def _best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` highest allowed scores of each line; of equal ones the first columns."""
    k = min(k, score.shape[1])
    held = np.where(allowed, score, -np.inf)
    limit = np.partition(held, -k, axis=1)[:, -k][:, None]
    above = held > limit
    level = (held == limit) & allowed
    level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level)


def _scored(anchors: DataFrame, rows: DataFrame, keep: Callable[..., list[tuple]]) -> DataFrame:
    """The pairs (``row`` of the anchor, ``slot``, ``vec_id``, ``score``) that ``keep`` picks from each block of scores.

    ``keep`` gets the anchors, the labels of the rows, a matrix of scores and one
    that tells which rows are not the anchor itself; it returns (slot, lines, columns).
    """
    across, down = (max(1, -(-df.count() // most)) for df, most in ((anchors, ANCHORS), (rows, ROWS)))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count))).withColumn(other, every)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            size = left.column("size")[0].as_py()
            ours, theirs = (
                t.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, size)
                for t in (left, right)
            )
            score, ids = ours @ theirs.T, right.column("vec_id").to_numpy()
            others = left.column("vec_id").to_numpy()[:, None] != ids
            numbers = left.column("row").to_numpy()
            for slot, line, column in keep(left, right.column("label").to_numpy(), score, others):
                found.append((numbers[line], np.full(len(line), slot), ids[column], score[line, column].astype(np.int64)))
        return pa.table(dict(zip(("row", "slot", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["size", "across", "down"]
    left = dealt(anchors, "across", across, "down", down).groupBy(keys)
    right = dealt(rows, "down", down, "across", across)
    right = right.toDF(*right.columns).groupBy(keys)  # columns of its own, as anchors are rows too
    return left.cogroup(right).applyInArrow(run, "row long, slot long, vec_id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest score of each key, numbered by ``rank``; of equal ones the smaller ids."""
    highest = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, k: int = 10, positives: int = 5, low: int = 30, high: int = 90, steps: int = 256
) -> DataFrame:
    """The first ``k`` negatives for each anchor and each of its first ``positives`` rows of the same label.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``. A score is the inner product of two rows with
    components rounded down to whole numbers of ``1 / steps``. Rows of another
    label count if their score lies between ``low`` and ``high`` percent of the
    positive's score. Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. A positive without negatives has no
    row. Rows with a null id or label, a null vector, or a component that is null
    or not finite take no part, nor do those too long for exact scores (a squared
    length of 2**52 in steps). Vectors of different lengths never meet, and rows
    that repeat an id are never each other's positives.
    """
    rows = saved(quantised(vectors, steps), "whole_vectors")
    anchors = rows.where(is_anchor)

    def alike(left: pa.Table, labels: np.ndarray, score: np.ndarray, others: np.ndarray) -> list[tuple]:
        return [(0, *_best(score, others & (left.column("label").to_numpy()[:, None] == labels), positives))]

    near = _first(_scored(anchors, rows, alike), ["row"], positives)
    near = near.select(
        "row", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"-floor(-score * {low} / 100D)").alias("least"), F.expr(f"floor(score * {high} / 100D)").alias("most"),
    )
    near = saved(near.where("least <= most"), "positives")
    limits = F.reverse(F.array_sort(F.collect_set("most"))).alias("limits")
    limits = near.groupBy("row").agg(limits, F.min("least").alias("least"))

    def by_slot(left: pa.Table, labels: np.ndarray, score: np.ndarray, others: np.ndarray) -> list[tuple]:
        upper = np.full((left.num_rows, positives + 1), -np.inf)
        for line, found in enumerate(left.column("limits").to_pylist()):
            upper[line, : len(found)] = found
        wanted = others & (left.column("label").to_numpy()[:, None] != labels)
        wanted &= score >= left.column("least").to_numpy()[:, None]
        slots = []
        for slot in range(positives):
            inside = wanted & (score <= upper[:, [slot]]) & (score > upper[:, [slot + 1]])
            slots.append((slot, *_best(score, inside, k)))
        return slots

    best = _first(_scored(anchors.join(limits, "row"), rows, by_slot), ["row", "slot"], k).drop("rank")
    own = near.join(limits.select("row", "limits"), "row")
    own = own.withColumn("from", F.array_position("limits", F.col("most")) - 1).drop("limits")
    met = own.join(best, "row").where("slot >= from and score >= least")
    found = _first(met, ["row", "positive_id"], k)
    return found.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
