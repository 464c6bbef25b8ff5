"""Token ids of whole texts, one distinct piece of text at a time.

The vocabulary drops white space, so a text's ids are those of its words in
order, and a word's ids are those of its runs of ASCII letters and of ASCII
punctuation. Each distinct run of a worker's texts is encoded once; ids are
then copied for all texts together.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerlens.llm.words import _LOWER, span_hashes, text_bytes, word_spans

#: Places in a worker's memory of runs (32 MB), and ids kept for them (16 MB) before it starts afresh.
#: A worker keeps them between tasks, beside the memory of whatever it runs next.
PLACES = 1 << 21
MOST_IDS = 1 << 22

#: Runs that are encoded in one call, which holds far more than their ids.
PART = 1 << 13

#: Stands between runs that are encoded together; a run that holds it is encoded alone.
MARK = "~"

# 1: ASCII letters, 2: ASCII punctuation without the apostrophe, which binds to letters; 0: all else.
_KIND = np.zeros(256, np.uint8)
for _code in range(0x21, 0x7F):
    if chr(_code).isalpha():
        _KIND[_code] = 1
    elif not chr(_code).isdigit() and chr(_code) != "'":
        _KIND[_code] = 2


class RunEncoder:
    """Ids of runs of text, each distinct run encoded once and remembered by its hash."""

    def _forget(self) -> None:
        self.known = np.zeros(PLACES, np.uint64)
        self.begin = np.zeros(PLACES, np.int32)
        self.count = np.full(PLACES, -1, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode_runs(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct runs, one after another, and the count of each run's ids."""
        raise NotImplementedError

    def _run_ids(
        self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs in order, and the bounds of each run's ids."""
        if len(self.ids) > MOST_IDS:
            self._forget()
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        begin, count = self.begin[place].astype(np.int64), self.count[place].astype(np.int64)
        new = np.flatnonzero((self.known[place] != hashes) | (count < 0))
        if len(new):
            distinct, first, each = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            ids, own_count = self._encode_runs(raw, starts[at], ends[at])
            own_begin = len(self.ids) + np.cumsum(own_count) - own_count
            self.ids = np.concatenate([self.ids, ids])
            begin[new], count[new] = own_begin[each], own_count[each]
            self.known[place[at]], self.begin[place[at]], self.count[place[at]] = distinct, own_begin, own_count
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], count)], total


class WordEncoder(RunEncoder):
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``.

    A text that holds one of the vocabulary's special marks, such as an end
    mark, goes to the tokenizer whole, which gives the mark its own id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        probe = "Ab's,\n(c)  d_e 12 \u00c9t\u00e9"
        apart = [i for run in [MARK, *probe.split()] for i in self._whole(run)]
        self.mark = apart[0]
        if self._whole(f"{MARK} {probe}") != apart or self.encode(pa.array([probe]))[0].tolist() != apart[1:]:
            raise ValueError(f"{path} keeps white space or splits words by other rules than this encoder")

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_runs(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._encode_part(raw, starts[k : k + PART], ends[k : k + PART]) for k in range(0, len(starts), PART)]
        return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])

    def _encode_part(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = [raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        # One call takes many runs between marks: a call's own cost is several times that of a run.
        whole = [k for k, run in enumerate(runs) if MARK in run]
        held = {k: runs[k] for k in whole}
        for k in whole:
            runs[k] = ""
        joined = f" {MARK} ".join([*runs, ""])
        found = self.tokenizer.encode_batch_fast([joined, *held.values()], add_special_tokens=False)
        ids = np.array(found[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        count = np.diff(marks, prepend=-1) - 1
        ids = ids[ids != self.mark]
        if held:
            own = [np.array(x.ids, np.uint32) for x in found[1:]]
            ids = np.insert(ids, np.repeat((np.cumsum(count) - count)[whole], [len(x) for x in own]), np.concatenate(own))
            count[whole] = [len(x) for x in own]
        return ids, count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds of each text's ids."""
        raw, bounds = text_bytes(texts)
        nothing = np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if not len(raw):
            return nothing
        starts, ends, _ = word_spans(raw, bounds)
        if not len(starts):
            return nothing
        kind = _KIND[raw]
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        cut = cut[bounds[np.searchsorted(bounds, cut)] != cut]
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        ids, total = self._run_ids(raw, starts, ends, span_hashes(_LOWER[raw], starts, ends))
        return self._with_special(texts, ids, total[np.searchsorted(starts, bounds)])

    def _with_special(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same ids and bounds, with texts that hold a special mark encoded whole."""
        holds = np.zeros(len(texts), bool)
        for mark in self.special:
            holds |= pc.match_substring(texts, mark).fill_null(False).to_numpy(zero_copy_only=False)
        if not holds.any():
            return ids, bounds
        each = np.split(ids, bounds[1:-1])
        for k in np.flatnonzero(holds).tolist():
            each[k] = np.array(self._whole(texts[k].as_py()), np.uint32)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder a worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
