"""Rows of one key handled together inside a task, without one call of Spark for each key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(found: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole keys from batches sorted by ``keys``, which hold integers; each has the keys of one batch or so."""
    held: list[pa.RecordBatch] = []
    for batch in found:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        changes = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held = [batch.slice(changes[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Bounds of the runs of equal keys in a sorted table."""
    values = np.stack([table.column(k).to_numpy() for k in keys])
    changes = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
    return np.concatenate([[0], changes, [table.num_rows]])


def lowest_reached(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` the smallest one that links lead to; ``near`` is a symmetric matrix of links."""
    order = np.argsort(nodes)
    label = np.empty(len(nodes), np.int64)
    label[order] = np.arange(len(nodes))
    while True:
        least = np.minimum(label, np.where(near, label, len(nodes)).min(axis=1))
        if (least == label).all():
            return nodes[order][label]
        label = least
