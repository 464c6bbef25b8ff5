"""Written datasets read back equal to the queries that they hold; a repeated run changes nothing."""

from collections import Counter

import pytest

from ledgerlens.plans import jobs, merge
from tests.compare import canon
from tests.conftest import SMALL


def bag(df, columns=None):
    def plain(value):
        if isinstance(value, float):
            return round(value, 6)
        return tuple(map(plain, value)) if isinstance(value, tuple) else value

    return Counter(tuple(plain(canon(v)) for v in r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("summaries"))
    return out, bag(jobs.summary_batch_job(spark, SMALL, out))


def test_repeated_batch_leaves_the_stored_summary_as_it_was(spark, tmp_path):
    store, ledger = str(tmp_path / "store"), jobs.unified_ledger(spark, SMALL)
    before = bag(jobs.monthly_summary_merge(spark, SMALL, store))
    merge.apply_batch(ledger.where("source = 'database'"), store, "database-1")
    assert bag(merge.read_monthly_summary(spark, store)) == before == bag(jobs.monthly_summary(spark, SMALL))


def test_repeated_merge_gives_the_same_profile_snapshot(spark, tmp_path):
    path = str(tmp_path / "profiles")
    first = bag(jobs.profile_memory_merge(spark, SMALL, path))
    assert bag(jobs.profile_memory_merge(spark, SMALL, path)) == first == bag(spark.read.parquet(path))
