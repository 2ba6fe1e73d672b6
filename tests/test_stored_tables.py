from datetime import datetime
from itertools import permutations

import pytest

from tests.comparison import assert_rows_equal, plan_of
from tests.lines import create_df, line
from tillmart.sources import files
from tillmart.sources.stored_table import StoredTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", SCHEMA, key=["key"], fold_after=4)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), SCHEMA)


def test_new_table_is_empty(table):
    assert table.read().columns == ["key", "value"]
    assert_rows_equal(table.read(), [])


def test_upsert_replaces_all_rows_for_matching_keys_including_null(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        rows(("a", 6), (None, 7), (None, 7)), stale_keys=rows(("a", 0), ("c", 0))
    )
    table.append(rows(("a", 8)))
    assert_rows_equal(
        table.read(), [("a", 6), ("a", 8), ("b", 3), (None, 7), (None, 7)]
    )
    assert table.read(version=1).count() == 5


def test_upsert_is_idempotent_per_label_after_compaction(table, rows):
    for value in (1, 2, 3, 4, 1):
        table.upsert(rows(("a", value), (str(value), 0)), f"batch-{value}")
    assert [(commit.version, commit.level) for commit in table.commits()] == [(5, 1)]
    assert_rows_equal(table.read(), [("a", 4), *[(key, 0) for key in "1234"]])
    assert len(table.unused_folders()) == 4


def test_compacted_upserts_still_replace_and_delete_older_rows(table, rows):
    table.replace(rows(("a", 0), ("b", 0), ("c", 0)))
    table.upsert(rows(), stale_keys=rows(("b", 0)))
    for value in (1, 2, 3):
        table.upsert(rows(("a", value)), stale_keys=rows(("a", 0)))
    assert [commit.version for commit in table.commits()] == [1, 6]
    assert_rows_equal(table.read(), [("a", 3), ("c", 0)])


def test_latest_version_lookup_needs_few_file_checks(table, monkeypatch):
    checked_paths = []

    def fake_is_file(spark, path):
        checked_paths.append(path)
        return int(path.rpartition("/")[2]) <= 500_000

    monkeypatch.setattr(files, "is_file", fake_is_file)
    assert table.version() == 500_000 and len(checked_paths) < 40


def test_clustered_table_lookup_prunes_buckets(spark, tmp_path, rows, written):
    table = StoredTable(spark, str(tmp_path), SCHEMA, cluster_by=["key"])
    table.replace(rows(*[(str(n), n) for n in range(100)], (None, 0)))
    assert_rows_equal(
        table.rows_sharing(rows(("7", 0), ("x", 0), (None, 0))), [("7", 7)]
    )
    assert "In(_bucket" in plan_of(written[-1])


def test_interrupted_write_preserves_existing_rows(table, rows, stopped_before_commit):
    table.replace(rows(("a", 1)))
    with stopped_before_commit("table"):
        table.replace(rows(("b", 2)), "second")
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)), "second")
    assert_rows_equal(table.read(), [("b", 2)])


def test_write_fails_on_concurrent_commit_conflict(table, rows, monkeypatch):
    table.replace(rows(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="Another writer"
    ):
        patch.setattr(table, "commits", lambda: [])
        table.replace(rows(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1)])


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


RECEIVED_AT = datetime(2024, 1, 1)
BATCHES = (
    [
        (*line("1", quantity=11), 1, RECEIVED_AT, False),
        (*line("2", quantity=21), 1, RECEIVED_AT, False),
    ],
    [(*line("1", quantity=12), 2, RECEIVED_AT, False)] * 2
    + [(*line("9"), 1, RECEIVED_AT, False)],
    [("2", *[None] * 7, 2, RECEIVED_AT, True)],
)
