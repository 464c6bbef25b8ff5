"""Stretches of a text that repeat one sequence of words over and over.

Menus, boilerplate and stuck generators leave such runs in a corpus. A run is a
stretch of consecutive words with smallest period p that repeats at least twice
and that no neighbouring word extends. Every run holds a Lyndon word as its
root, which starts at some word and ends before the next suffix that is smaller
(or, in the reversed order, larger). So each word gives two candidate periods;
suffix trees of the text and of its reversal tell how far each one reaches to
the right and to the left.

Each text is handled within its row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_tree import Suffixes, next_smaller
from ledgerlens.llm.words import batches, mix, span_hashes, text_bytes, word_spans

LEAST = 12  # words of a run


def repeating_parts(words: np.ndarray, texts: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run of ``least`` words or more, and a number for each stretch of them.

    A run of length n and period p agrees with itself, p words on, over n - p
    words, which is half of ``least`` or more. So each of its words lies in a
    sequence of that size that occurs again in the same stretch. Others are cut
    out, until nothing more can go.
    """
    size = (least + 1) // 2
    places, part = np.arange(len(words)), texts.astype(np.uint64)
    while len(places) >= least:
        held = words[places]
        many = len(places) - size + 1
        with np.errstate(over="ignore"):
            sequence = mix(part[:many])
            for k in range(size):
                sequence = (sequence ^ (sequence >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + held[k : k + many]
        order = np.argsort(sequence)
        equal = sequence[order[1:]] == sequence[order[:-1]]
        again = np.zeros(many, bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        again &= part[:many] == part[size - 1 :]
        edges = np.zeros(len(places) + 1, np.int64)
        edges[:many] += again
        edges[size : size + many] -= again
        stays = np.cumsum(edges[:-1]) > 0
        if stays.all():
            return places, part
        left = np.flatnonzero(stays)
        new = np.ones(len(left), bool)
        new[1:] = (np.diff(left) > 1) | (part[left[1:]] != part[left[:-1]])
        places, part = places[left], np.cumsum(new).astype(np.uint64)
    return places[:0], part[:0]


def find_runs(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, numbers from 1, by start, then period."""
    count = len(words)
    ahead = Suffixes(np.append(words, 0))
    back = Suffixes(np.append(words[::-1], 0))
    rank = ahead.rank[:count]
    at = np.arange(count)
    ends = np.concatenate([next_smaller(rank.tolist()), next_smaller((-rank).tolist())])
    start, other = np.concatenate([at, at])[ends < count], ends[ends < count]
    period = other - start
    right = ahead.agree(start, other)
    left = np.zeros(len(start), np.int64)
    inner = np.flatnonzero(start > 0)
    left[inner] = back.agree(count - start[inner], count - other[inner])
    length = left + period + right
    good = length >= np.maximum(least, 2 * period)
    found = np.unique(np.stack([start - left, period, length], axis=1)[good], axis=0)
    return found[:, [0, 2, 1]]


def _text_runs(words: np.ndarray, texts: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts of a batch, with places counted over the batch, and the text of each run."""
    places, part = repeating_parts(words, texts, least)
    found, owner = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
    bounds = np.searchsorted(places, firsts)
    for text in np.flatnonzero(np.diff(bounds)):
        own = places[bounds[text] : bounds[text + 1]]
        _, number = np.unique(words[own], return_inverse=True)
        # A word of its own stands between stretches, so no run crosses their border.
        cuts = np.flatnonzero(np.diff(part[bounds[text] : bounds[text + 1]])) + 1
        between = number.max() + 2 + np.arange(len(cuts))
        runs = find_runs(np.insert(number + 1, cuts, between), least)
        runs[:, 0] = np.insert(own, cuts, -1)[runs[:, 0]]
        found.append(runs)
        owner.append(np.full(len(runs), text))
    return np.concatenate(found), np.concatenate(owner)


def _without_repeats(
    raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, stays: np.ndarray, count: int
) -> pa.Array:
    """The words that stay, joined by one space, as one string for each of ``count`` texts."""
    starts, ends, texts = starts[stays], ends[stays], texts[stays]
    marks = np.zeros(len(raw) + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    keep = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    inner = ends[:-1][texts[1:] == texts[:-1]]  # another word follows, and so does a space
    raw = raw.copy()
    raw[inner] = 0x20
    keep[inner] = True
    sizes = np.bincount(texts, ends - starts, count) + np.maximum(np.bincount(texts, minlength=count) - 1, 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(count, pa.py_buffer(bounds), pa.py_buffer(raw[keep]))


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``n_words``, ``runs`` and ``collapsed`` text.

    A word is a run of characters other than space and ``\\x09``-``\\x0D``, and
    case counts. ``runs`` holds start (words from 0), length and period of each
    run of ``least`` words or more, by start, then period. ``collapsed`` holds
    the text with one space between words and without those that only repeat:
    a word goes if it stands in any run after that run's first period.

    A null or empty text has no words, no runs and an empty collapsed text.
    Rows that repeat an id each keep their own result. Other columns are left out.
    """

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found, "text"):
            raw, bounds = text_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(raw, bounds) if len(raw) else (np.zeros(0, int),) * 2 + (bounds,)
            counts = np.diff(firsts)
            texts = np.repeat(np.arange(len(batch)), counts)
            runs, owner = _text_runs(span_hashes(raw, starts, ends), texts, firsts, least)
            begin, length, period = runs.T
            drops = np.zeros(len(starts) + 1, np.int64)
            np.add.at(drops, begin + period, 1)
            np.add.at(drops, begin + length, -1)
            fields = [pa.array(x) for x in (begin - firsts[owner], length, period)]
            steps = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(steps, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    _without_repeats(raw, starts, ends, texts, np.cumsum(drops[:-1]) == 0, len(batch)).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its number of runs, its longest run, and digests of runs and text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.try_element_at(
        F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"]))),
        F.lit(1),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
