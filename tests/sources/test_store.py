from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.sources.store import Append, Replace, ReplacePartitions, Store
from tests.helpers import stopped_at_commit, values


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def read_sorted_rows(store, table):
    return sorted(values(Store(store.spark, store.root).read(table)))


def test_commit_replaces_or_appends_only_specified_tables(spark, store):
    store.commit({name: Replace(spark.range(2)) for name in "abc"}, bookmark=["first"])
    snapshot_df = store.read("a")
    store.commit({"a": Replace(spark.range(5, 6)), "b": Append(spark.range(1))})
    assert [read_sorted_rows(store, name) for name in "abc"] == [[5], [0, 0, 1], [0, 1]]
    assert sorted(values(snapshot_df)) == [0, 1]
    assert Store(spark, store.root).bookmark == ["first"]


def test_sort_order_is_preserved_across_files(spark, store, large_data_plans):
    store.commit({"t": Replace(spark.range(1000).repartition(3).orderBy(F.desc("id")))})
    files = sorted(Path(*store.folders("t")).glob("part-*"))
    assert len(files) > 1
    written_ids = [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert written_ids == list(reversed(range(1000)))


def test_only_recent_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("tallyframe.sources.store.MAX_APPENDED_FOLDERS", 2)
    store.commit({"t": Replace(spark.range(1))})
    folders = []
    for row_id in range(1, 6):
        store.commit({"t": Append(spark.range(row_id, row_id + 1))})
        folders.append(store.folders("t"))
    assert list(map(len, folders)) == [2, 3, 3, 4, 4]
    assert folders[4][:2] == folders[2][:2] and folders[4][0] == folders[0][0]
    assert read_sorted_rows(store, "t") == [0, 1, 2, 3, 4, 5]


def test_empty_append_creates_table_without_data_folder(spark, store):
    store.commit({"t": Append(spark.range(0))})
    assert store.folders("t") == read_sorted_rows(store, "t") == []


def test_prepared_table_is_visible_only_after_commit(spark, store):
    assert sorted(values(store.prepare("t", Replace(spark.range(2))))) == [0, 1]
    assert "t" not in Store(spark, store.root)
    store.commit({})
    assert read_sorted_rows(store, "t") == [0, 1]


def test_only_affected_partitions_are_overwritten(spark, store):
    partition_expr = F.floor(F.col("id") / 10)
    store.commit(
        {"t": ReplacePartitions(spark.range(0, 30, 5), partition_expr, touched=())}
    )
    unaffected_folders = store.folders("t", [0])
    store.commit(
        {"t": ReplacePartitions(spark.range(11, 12), partition_expr, touched=[1, 2])}
    )
    assert read_sorted_rows(store, "t") == [0, 5, 11]
    assert store.folders("t", [0]) == unaffected_folders
    assert values(store.read("t", [2])) == []


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.commit({"good": Replace(spark.range(1)), "bad": Replace(spark.range(1))})
    failing_df = spark.range(1).filter(
        F.raise_error(F.col("id").cast("string")).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.commit({"good": Replace(spark.range(9)), "bad": Replace(failing_df)})
    assert read_sorted_rows(store, "good") == read_sorted_rows(store, "bad") == [0]


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    store.commit({"t": Replace(spark.range(1))})
    with stopped_at_commit():
        store.commit({"t": Replace(spark.range(2))})
    store.commit({"t": Replace(spark.range(3))})
    on_disk = {str(folder) for folder in Path(store.root, "t").iterdir()}
    assert len(on_disk) == 3
    assert set(store.unused_folders()) == on_disk - set(store.folders("t"))


def test_commit_from_stale_writer_fails(spark, store):
    stale_store = Store(spark, store.root)
    store.commit({"t": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_store.commit({"t": Replace(spark.range(9))})
    assert read_sorted_rows(store, "t") == [0]


def test_store_loads_latest_commit(spark, store):
    for bookmark in range(20):
        store.commit({}, bookmark=bookmark)
        assert Store(spark, store.root).bookmark == bookmark


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="no table 'absent'"):
        store.read("absent")
