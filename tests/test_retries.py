"""Tests that results stay correct when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from tallyshelf.operators.baskets import find_copurchased_pairs
from tallyshelf.plans import analytics_sql, feeds_sql
from tallyshelf.schemas import SALES
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.feed_files import export_batches, read_exported_records
from tests.support import to_multiset, run_sql


@pytest.fixture
def data(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


@pytest.fixture
def flaky(data, tmp_path):
    """Yield a table reader whose tasks fail on their first attempt after emitting some rows."""
    failure_marker = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                failure_marker.touch()
                raise OSError("executor lost")
            yield batch

    yield lambda name: data.read(name).repartition(3).mapInArrow(
        fail_first_attempt, data.read(name).schema
    )
    assert failure_marker.exists()


def test_export_is_correct_after_task_retry(spark, data, flaky, tmp_path):
    records_df = read_exported_records(
        spark, export_batches(flaky("sales_feed"), SALES, str(tmp_path))
    )
    assert to_multiset(records_df.collect()) == to_multiset(
        run_sql(data.folder, feeds_sql.EXPORT_SALES_FEED)[1]
    )


def test_copurchased_pairs_are_correct_after_task_retry(data, flaky):
    expected = run_sql(data.folder, analytics_sql.BOOKS_BOUGHT_TOGETHER)[1]
    assert to_multiset(
        find_copurchased_pairs(flaky("sales_fact")).collect()
    ) == to_multiset(expected)
