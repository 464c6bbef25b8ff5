"""Packing of tokenised documents into training sequences of equal cost.

Attention over a piece of n tokens costs about ``n + quadratic * n**2``. Each
task tokenises its documents and packs them in groups of about two million
tokens: long documents first, each into the cheapest sequence that still has
room for it. A group opens exactly as many places as it has tokens, so nothing
is padded; what is short of a full sequence goes to sequences of a power of
two. Ids never leave the task, so nothing is shuffled at any size.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.storage import table
from ledgerlens.llm.tokens import encoder
from ledgerlens.llm.words import batches

LENGTH = 4096
#: Cost of a token pair beside that of a token: at 4096 tokens both parts weigh the same.
QUADRATIC = 1 / 4096
GROUP_TOKENS = 1 << 21
END_ID = 2

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def places(total: int, length: int = LENGTH) -> np.ndarray:
    """Capacities that add up to ``total``: full sequences, then powers of two for the rest."""
    rest = total % length
    short = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.array([length] * (total // length) + short, np.int64)


def pack(sizes: np.ndarray, length: int = LENGTH, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence.

    Each piece goes to the cheapest sequence with room for all of it. When no
    sequence has, the piece is cut to fill the one with the most room.
    """
    room = places(int(sizes.sum()), length)
    filled, cost, pieces = np.zeros(len(room), np.int64), np.zeros(len(room)), []

    def put(doc: int, start: int, size: int, into: int) -> None:
        pieces.append((doc, start, size, into, int(filled[into])))
        filled[into] += size
        room[into] -= size
        cost[into] += size + quadratic * size * size

    full = 0
    left = sizes % length
    for doc in np.flatnonzero(sizes >= length):
        for start in range(0, int(sizes[doc] - left[doc]), length):
            put(int(doc), start, length, full)
            full += 1
    for doc in np.argsort(-left, kind="stable"):
        start, size = int(sizes[doc] - left[doc]), int(left[doc])
        while size:
            fits = room >= size
            into = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            part = min(size, int(room[into]))
            put(int(doc), start, part, into)
            start, size = start + part, size - part
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, quadratic: float = QUADRATIC, with_ids: bool = False
) -> DataFrame:
    """Pieces of all documents of ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` tokens.

    ``tokenizer`` is a file that every executor can read. A document is its
    ids and the end id; a null or empty text is the end id alone. Rows with
    the same id are packed as documents of their own. ``with_ids`` adds the
    ids themselves.
    """

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        next_id = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        waiting = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            doc_ids = pa.concat_arrays([x[0] for x in held])
            ids = np.concatenate([x[1] for x in held])
            sizes = np.concatenate([x[2] for x in held])
            begin = np.cumsum(sizes) - sizes
            doc, start, size, sequence, offset = np.array(pack(sizes, length, quadratic), np.int64).T
            cuts = [ids[a : a + n] for a, n in zip((begin[doc] + start).tolist(), size.tolist())]
            columns = {
                "doc_id": doc_ids.take(pa.array(doc)),
                "start": start,
                "length": size,
                "ids_crc32": np.fromiter((zlib.crc32(x.tobytes()) for x in cuts), np.int64, len(cuts)),
                "doc_tokens": sizes[doc],
                "sequence_id": sequence + next_id,
                "offset": offset,
            }
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(bounds, np.concatenate(cuts).astype(np.int32))
            next_id += int(sequence.max()) + 1
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches(found, "text"):
            ids, bounds = encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
            held.append((batch.column("doc_id"), ids, np.diff(bounds) + 1))
            waiting += len(ids)
            if waiting >= GROUP_TOKENS:
                yield packed()
                held, waiting = [], 0
        if held:
            yield packed()

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return columns.mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, tables_dir, "documents"), path)
