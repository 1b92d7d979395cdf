"""Work folders of finished jobs."""

import os

import pytest

from panelspark.session import materialize, temporary_results


def folder_of(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_folders_made_within_the_block_are_removed(spark, scratch):
    before = materialize(spark.range(5), "before")
    with temporary_results(spark):
        outer = folder_of(materialize(spark.range(5), "outer"))
        with temporary_results(spark):
            inner = materialize(spark.range(7), "inner")
            inner.write.parquet(f"{scratch}/kept")
            inside = folder_of(inner)
        assert not os.path.exists(inside) and os.path.exists(outer)
    assert not os.path.exists(outer)
    after = materialize(spark.range(3), "after")
    assert (before.count(), after.count(), spark.read.parquet(f"{scratch}/kept").count()) == (5, 3, 7)


def test_folders_are_removed_after_an_error(spark):
    with pytest.raises(KeyError), temporary_results(spark):
        made = folder_of(materialize(spark.range(5), "failed"))
        raise KeyError
    assert not os.path.exists(made)


def test_files_of_few_rows(spark):
    stored = materialize(spark.range(10).coalesce(1), "wide-rows", rows_per_file=1)
    assert len(stored.inputFiles()) == 10 and stored.count() == 10
