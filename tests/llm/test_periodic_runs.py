"""Runs found through suffix trees, against a search that tries every period."""

import random

import numpy as np
import pytest

from ledgerlens.llm.periodic_runs import find_runs, periodic_runs, run_report
from ledgerlens.llm.suffix_tree import Suffixes

DRAW = random.Random(11)


def every_run(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(s <= start and s + n >= start + length for s, n, _ in found if end > start)
            if length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def draw():
    words = [DRAW.randrange(1, DRAW.choice([2, 3, 4, 9])) for _ in range(DRAW.randrange(1, 50))]
    return words[: DRAW.randrange(1, 12)] * DRAW.randrange(1, 7) + words


def test_common_starts_of_suffixes():
    words = [1, 2, 1, 2, 1, 3, 1, 2, 1, 0]
    found = Suffixes(np.array(words))
    order = sorted(range(len(words)), key=lambda i: words[i:])
    assert [order.index(i) for i in range(len(words))] == found.rank.tolist()
    i, j = np.array([0, 0, 1, 4, 0]), np.array([2, 6, 7, 8, 1])
    assert found.agree(i, j).tolist() == [3, 3, 2, 1, 0]


@pytest.mark.parametrize("least", [2, 3, 12])
def test_runs_equal_a_search_over_all_periods(least):
    for _ in range(500):
        words = draw()
        assert list(map(tuple, find_runs(np.array(words), least).tolist())) == every_run(words, least)


def test_documents(spark):
    texts = [" ".join(f"w{x}" for x in draw()) for _ in range(200)]
    menu = "home shop\tcart "
    texts += [None, "", " \n ", "one", menu * 400, "x" * 9000, "é " * 12, "a " * 11, "start " + menu * 5 + "end " + menu * 5]
    docs = spark.createDataFrame([(i % 205, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, n_words int")
    found = periodic_runs(docs.coalesce(2)).collect()
    assert len(found) == len(texts)
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = every_run(words, 12)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i % 205, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in again)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(want)


def test_report_names_the_longest_run(spark):
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    runs = [(0, 12, 5), (20, 14, 3), (20, 14, 7), (40, 14, 1)]
    got = run_report(spark.createDataFrame([(1, 99, runs, "a"), (2, 0, [], "")], schema)).collect()
    assert tuple(got[0])[:6] == (1, 4, 20, 14, 3, 4666)
    assert tuple(got[1])[:6] == (2, 0, None, None, None, None)
    assert got[1].runs_sha256 == got[1].collapsed_sha256  # both of nothing


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_report(periodic_runs(docs)).count() == 0
