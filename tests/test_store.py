"""Test that commits are atomic and idempotent, and that upserts and compaction retain the correct rows."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from studyhall.schema import TABLES
from studyhall.sources.store import Append, Replace, Store, Upsert
from studyhall.sources.tables import compute_fingerprint, open_store, open_tables
from tests.helpers import assert_same_rows, make_df, load_rows


def get_input_folders(store: Store, table: str) -> set[str]:
    return {file.rpartition("/")[0] for file in store[table].inputFiles()}


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, "key string, value int")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_create_tables_applies_schemas_and_preserves_existing_rows(
    spark, store, odd_dir
):
    store.commit({"xp": Append(make_df(spark, [(1, 2, 3)], "xp"))})
    store.create_tables()
    for name in TABLES:
        assert store[name].dtypes == open_tables(spark, odd_dir)[name].dtypes
        assert store[name].count() == (name == "xp")


def test_failed_write_aborts_entire_commit(spark, store, pairs):
    store.commit({"left": Append(pairs(("a", 1)))})
    failing_df = pairs(("b", 2)).withColumn(
        "value", raise_error("disk full").cast("int")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit({"left": Append(pairs(("b", 2))), "right": Append(failing_df)})
    reopened_store = Store(spark, store.location)
    assert_same_rows(reopened_store["left"], [("a", 1)])
    assert "right" not in reopened_store


def test_batch_commits_are_idempotent(store, pairs):
    for source, batch_id in [
        ("one", 0),
        ("one", 0),
        ("two", 0),
        ("one", 1),
        ("one", 0),
    ]:
        store.commit({"log": Append(pairs((source, batch_id)))}, source, batch_id)
    assert_same_rows(store["log"], [("one", 0), ("two", 0), ("one", 1)])


def test_transactions_are_atomic_and_isolated(spark, store, pairs):
    store.commit({"log": Append(pairs(("a", 1))), "dropped": Append(pairs())})
    with pytest.raises(ZeroDivisionError), store.transaction("failing") as txn:
        txn.commit({"log": Append(pairs(("lost", 0)))})
        raise ZeroDivisionError
    with store.transaction("both") as txn:
        txn.commit({"log": Append(pairs(("b", 2))), "dropped": None})
        txn.commit({"copy": Append(txn["log"])})
        assert store["log"].count() == Store(spark, store.location)["log"].count() == 1
    for reader in (store, Store(spark, store.location)):
        assert_same_rows(reader["copy"], [("a", 1), ("b", 2)])
        assert (
            reader.has_applied("both")
            and not reader.has_applied("failing")
            and "dropped" not in reader
        )


def test_commit_from_stale_writer_is_rejected(spark, store, pairs):
    stale_writer = Store(spark, store.location)
    store.commit({"log": Append(pairs(("first", 1)))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"log": Append(pairs(("second", 2)))})


def test_upserts_replace_all_rows_per_key_before_and_after_compaction(store, pairs):
    batches = [
        [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        [("a", 3), ("b", 2), ("b", 3)],
        [],
        [("b", 4), ("d", 1)],
    ]
    for batch in batches:
        store.commit({"table": Upsert(pairs(*batch), ["key"])})
    for compact, folder_count in [
        (lambda: store.merge_recent(4), 4),
        (lambda: store.merge_recent(3), 2),
        (store.compact, 1),
    ]:
        compact()
        assert_same_rows(store["table"], [("a", 3), ("b", 4), ("c", 1), ("d", 1)])
        assert len(get_input_folders(store, "table")) == folder_count
    store.commit({"table": Replace(pairs(("z", 0)))})
    assert_same_rows(store["table"], [("z", 0)])


def test_merge_recent_uses_size_tiered_compaction(store, pairs):
    folders_by_batch = []
    for batch_id in range(10):
        store.commit({"log": Append(pairs(("a", batch_id)))})
        store.merge_recent(3)
        folders_by_batch.append(get_input_folders(store, "log"))
    assert list(map(len, folders_by_batch)) == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2]
    assert folders_by_batch[3] < folders_by_batch[6] < folders_by_batch[8]
    assert_same_rows(store["log"], [("a", batch_id) for batch_id in range(10)])


def test_highest_id_tracks_changes_without_rescanning(spark, store, monkeypatch):
    store.create_tables()
    assert store.highest_id("xp") == 0
    for change_type, id_, expected in [
        (Append, -7, -7),
        (Append, 9, 9),
        (Append, 3, 9),
        (Replace, 2, 2),
    ]:
        store.commit({"xp": change_type(make_df(spark, [(id_, 1, 1)], "xp"))})
        assert store.highest_id("xp") == expected
    store.commit({})
    monkeypatch.delattr(Store, "_read")
    assert Store(spark, store.location).highest_id("xp") == 2


def test_store_extends_base_tables_without_modifying_them_and_can_be_copied(
    spark, odd_dir, tmp_path
):
    base_rows = load_rows(odd_dir, "xp")
    open_store(spark, odd_dir, str(tmp_path / "here")).commit(
        {"xp": Append(make_df(spark, [(-99, 1, 1)], "xp"))}
    )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert_same_rows(
        open_tables(spark, str(tmp_path / "there"))["xp"], [*base_rows, (-99, 1, 1)]
    )
    assert_same_rows(open_tables(spark, odd_dir)["xp"], base_rows)


def test_fingerprint_depends_on_content_not_row_order(pairs):
    assert compute_fingerprint(pairs(("a", 1), ("b", 2))) == compute_fingerprint(
        pairs(("b", 2), ("a", 1))
    )
    assert compute_fingerprint(pairs(("a", 1), ("b", 2))) != compute_fingerprint(
        pairs(("a", 2), ("b", 1))
    )
