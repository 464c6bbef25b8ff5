"""SentencePiece ids of whole texts, with one forward pass over the shared prefixes of words.

Words, marked with a leading U+2581, are sorted into a trie that is walked
depth first. The best path to a node, a Viterbi state, is computed once for all
words below it. For a byte-pair model the state is the last piece of the node's
encoding: exactly one piece can end there, namely one that the merges leave
beside the last piece before it. So ids equal those of the model's own merging.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerlens.llm.storage import table
from ledgerlens.llm.tokens import RunEncoder
from ledgerlens.llm.words import batches, span_hashes, text_bytes

MARK = "▁"
#: Pairs of pieces a worker remembers before it starts afresh.
MOST_PAIRS = 1_000_000
#: Ids that are decoded at once, to bound memory.
MOST_DECODED = 1 << 19


class PieceEncoder(RunEncoder):
    """Encodes and decodes like the model of ``path``, a byte-pair model with byte fallback.

    Texts are cut wherever two characters meet that stand side by side in no
    piece, since merging never crosses such a place. All characters beyond
    ASCII count as one there, and are never cut from each other.
    """

    def __init__(self, path: str):
        model = self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).normalizer_spec
        #: Whether normalising only marks the spaces and the start of a text.
        self.plain = not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        self.of_piece = {model.id_to_piece(i): i for i in range(len(model)) if not special[i]}
        if any(MARK in piece.lstrip(MARK) for piece in self.of_piece):
            raise ValueError("the model has pieces across words")
        self.rank = {piece: -model.get_score(i) for piece, i in self.of_piece.items()}
        #: Pieces that merging can reach; the vocabulary may hold others.
        self.alone = {piece: i for piece, i in self.of_piece.items() if self._merged(piece) == [piece]}
        #: The longest piece that ends with some four letters; all other pieces there are shorter than four.
        self.reach: dict[str, int] = {}
        for piece in sorted(self.alone, key=len):
            if len(piece) > 3:
                self.reach[piece[-4:]] = len(piece)
        self.bytes = [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]

        kind = np.minimum(np.arange(256), 128)
        cut = np.ones((129, 129), bool)
        cut[128, 128] = False
        for piece in self.of_piece:
            codes = [min(ord(c), 128) for c in piece.replace(MARK, " ")]
            cut[codes[:-1], codes[1:]] = False
        self.cut = cut[kind][:, kind]

        surface = [b""] * len(model)
        for piece, i in self.of_piece.items():
            surface[i] = piece.replace(MARK, " ").encode()
        for k, i in enumerate(self.bytes):
            surface[i] = bytes([k])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.width = np.array([len(x) for x in surface], np.int64)
        self.place = np.cumsum(self.width) - self.width
        #: Ids with which a text usually begins, and those that need the model's own decoding.
        self.opens = np.array([x[:1] == b" " and not model.is_byte(i) for i, x in enumerate(surface)])
        self.odd = np.array([model.is_control(i) or model.is_unknown(i) for i in range(len(model))])
        self.odd[self.bytes[128:]] = True
        self.beside: dict[tuple[str, str], bool] = {}
        self._forget()

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best neighbours, again and again."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay(self, left: str, right: str) -> bool:
        """Whether merging the letters of two pieces ends with the two side by side."""
        found = self.beside[left, right] = self._merged(left + right) == [left, right]
        return found

    def _encode_runs(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct runs in sorted order; ``last[i]`` is the piece that ends the first i letters."""
        if len(self.beside) > MOST_PAIRS:
            self.beside.clear()
        data = raw.tobytes()
        runs = [data[a:b].decode().replace(" ", MARK) for a, b in zip(starts.tolist(), ends.tolist())]
        ids, beside, reach = self.alone, self.beside, self.reach
        last, before = [""], ""
        found: list[list[int]] = [[]] * len(runs)
        for k in sorted(range(len(runs)), key=runs.__getitem__):
            run = runs[k]
            shared = len(os.path.commonprefix([before, run]))
            del last[shared + 1 :]
            for end in range(shared + 1, len(run) + 1):
                far = end - reach.get(run[end - 4 : end], 3) if end > 3 else 0
                for start in range(far if far > 0 else 0, end):
                    piece = run[start:end]
                    if piece in ids:
                        stays = not start or beside.get((last[start], piece))
                        if stays or stays is None and self._stay(last[start], piece):
                            last.append(piece)
                            break
                else:
                    last.append(run[end - 1])  # not in the vocabulary: its bytes
            before = run
            path, end = [], len(run)
            while end:
                path.append(last[end])
                end -= len(last[end])
            own = found[k] = []
            for piece in reversed(path):
                if piece in ids:
                    own.append(ids[piece])
                else:
                    own += [self.bytes[code] for code in piece.encode()]
        flat = np.fromiter((i for own in found for i in own), np.uint32)
        return flat, np.array([len(own) for own in found], np.int64)

    def _marked(self, texts: pa.Array) -> pa.Array:
        """The normalised texts, with spaces for the marks."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.plain:
            spaced = pc.replace_substring(texts, MARK, " ")
            nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
            return pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, spaced, nothing))
        return pa.array([self.model.normalize(text).replace(MARK, " ") for text in texts.to_pylist()], pa.large_string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds of each text's ids."""
        raw, bounds = text_bytes(self._marked(texts))
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        opens = np.concatenate([[True], self.cut[raw[:-1], raw[1:]]])
        opens[bounds[:-1][bounds[:-1] < len(raw)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(raw))
        ids, total = self._run_ids(raw, starts, ends, span_hashes(raw, starts, ends))
        return ids, total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each list of ids; ``bounds`` are those of the lists in ``ids``.

        Bytes are copied for all lists together. Lists with control ids or
        bytes of longer characters go through the model, which mends broken ones.
        """
        full = np.flatnonzero(np.diff(bounds))
        first = ids[bounds[:-1][full]]
        width = self.width[ids]
        total = np.concatenate([[0], np.cumsum(width)])
        raw = self.surface[np.arange(total[-1]) + np.repeat(self.place[ids] - total[:-1], width)]
        odd = np.concatenate([[0], np.cumsum(self.odd[ids])])[bounds]
        by_model = np.diff(odd) > 0
        by_model[full] |= ~self.opens[first]
        edges = total[bounds]
        keep = np.ones(len(raw), bool)
        keep[edges[:-1][full[~by_model[full]]]] = False  # the mark before a text's first word
        for k in np.flatnonzero(by_model).tolist():
            keep[edges[k] : edges[k + 1]] = False
        edges = np.concatenate([[0], np.cumsum(keep)])[edges]
        plain = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(raw[keep])
        )
        if by_model.any():
            mended = [self.model.decode(ids[bounds[k] : bounds[k + 1]].tolist()) for k in np.flatnonzero(by_model)]
            plain = pc.replace_with_mask(plain, pa.array(by_model), pa.array(mended, pa.large_string()))
        return plain.cast(pa.string())


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder a worker, kept between tasks."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs`` (``doc_id``, ``text``).

    ``model`` is a file that every executor can read. A null or empty text has
    no ids; rows that repeat an id are encoded each. ``decoded`` adds the
    ``text`` that the ids stand for, in the same pass.
    """

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for batch in batches(found, "text"):
            ids, bounds = coder.encode(batch.column("text"))
            columns = {
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)),
            }
            if decoded:
                columns["text"] = coder.decode(ids, bounds)
            yield pa.RecordBatch.from_pydict(columns)

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return columns.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; null ids give an empty text."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            sizes = pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // MOST_DECODED
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False)
                texts = encoder(model).decode(ids, np.concatenate([[0], np.cumsum(sizes[start:end], dtype=np.int64)]))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(table(spark, tables_dir, "documents"), model, decoded=True)
