"""Tests for stores, keyed tables, JSON documents, the database source and the scratch directory."""

import csv
import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import physical_plan, rows
from tests.tables import HUGE_ID, make_dataframe
from viewrec.operators.logs import filter_through_week
from viewrec.sources import Store, files, keyed, list_documents, scratch
from viewrec.sources.csv_files import write_csv
from viewrec.sources.dashboard import MetricHistory
from viewrec.sources.feeds import Feed
from viewrec.sources.store import IncompleteStoreError


def test_tables_change_only_on_commit(spark, output):
    Store(spark, output).publish({"a": spark.range(2), "b": spark.range(1)}, week=1)
    uncommitted = Store(spark, output).change()
    uncommitted.replace("a", spark.range(9))
    reopened = Store(spark, output)
    assert (rows(reopened.read("a")), reopened.state) == ([(0,), (1,)], {"week": 1})

    reopened.publish({"a": spark.range(5, 6)}, week=2)
    latest = Store(spark, output)
    assert (rows(latest.read("a")), rows(latest.read("b")), latest.state) == (
        [(5,)],
        [(0,)],
        {"week": 2},
    )
    assert len(latest.superseded()) == 2 and not set(latest.superseded()) & set(
        latest.paths("a")
    )


def test_failed_write_leaves_all_tables_unchanged(spark, output):
    Store(spark, output).publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(1).select(F.raise_error("broken").cast("long"))
        Store(spark, output).publish({"a": spark.range(7), "b": failing_df})
    assert rows(Store(spark, output).read("a")) == [(0,)]


def test_conflicting_commit_is_rejected(spark, output):
    first = Store(spark, output).change()
    second = Store(spark, output).change()
    first.commit(writer=1)
    with pytest.raises(FileExistsError):
        second.commit(writer=2)
    assert Store(spark, output).state == {"writer": 1}


def test_detects_missing_tables_and_files(spark, output):
    store = Store(spark, output)
    store.publish({"a": spark.range(100, numPartitions=2)})
    store.verify(["a"])
    with pytest.raises(IncompleteStoreError):
        store.read("b")
    next(Path(store.paths("a")[0]).glob("part-*")).unlink()
    with pytest.raises(IncompleteStoreError):
        store.verify(["a"])


@pytest.mark.parametrize("base_rows", [5, 20_000], ids=["base rewritten", "base kept"])
def test_upserts_keep_latest_row_across_compaction(
    spark, output, monkeypatch, base_rows
):
    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 3)
    table = keyed.LatestRowTable(Store(spark, output), "t", ["id"])
    expected = {}
    for version, keys in enumerate(
        [range(base_rows), [1, 2], [2, -1], [3, -1], [2, -2]]
    ):
        table.upsert(
            make_dataframe(
                spark,
                "id bigint, version int",
                [(key, version or None) for key in keys],
            )
        )
        expected |= dict.fromkeys(keys, version or None)
        assert len(table.store.segments("t")) <= 3
    assert rows(table.read()) == sorted(expected.items())
    assert table.store.segments("t")[0].path.startswith("t/v1-") == (base_rows > 5)


def build_latest_rows_table(spark, output, *batches):
    table = keyed.LatestRowTable(Store(spark, output), "t", ["id"])
    for batch in batches:
        table.upsert(
            make_dataframe(
                spark,
                "version int, id bigint",
                [(version, key) for key, version in batch],
            ).coalesce(1)
        )
    return table


def test_large_updates_are_scanned_once_with_single_shuffle(spark, output):
    table = build_latest_rows_table(
        spark,
        output,
        *([(key + version, version) for key in range(3)] for version in range(3)),
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|\w*Exchange|\w*Join)",
        physical_plan(table.read()),
        re.MULTILINE,
    )
    assert plan_nodes == ["Scan", "Scan", "Scan", "Exchange"]
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 2)]


def test_small_updates_use_broadcast_anti_join(spark, output):
    table = build_latest_rows_table(
        spark, output, [(key, 0) for key in range(20_000)], [(1, 1)]
    )
    assert "BroadcastHashJoin LeftAnti" in physical_plan(table.read())


@pytest.mark.parametrize("padding", [0, 20_000], ids=["large updates", "small updates"])
def test_merge_strategies_agree_on_null_keys_duplicates_and_empty_updates(
    spark, output, padding
):
    unchanged_rows = [(1, 0), (1, 0), *((key, 0) for key in range(10, 10 + padding))]
    base = [(None, 0), (2, 0), (2, 0), (3, 0), *unchanged_rows]
    table = build_latest_rows_table(
        spark,
        output,
        base,
        [(None, 1), (2, 1), (2, 1), (3, 1)],
        [],
        [(None, 3), (3, None), (4, 3)],
    )
    assert Counter(rows(table.read())) == Counter(
        [(None, 0), (None, 3), (2, 1), (3, None), (4, 3), *unchanged_rows]
    )


def test_feed_contains_only_current_run_and_preserves_unrelated_files(
    spark, output, monkeypatch
):
    def read_csv_ids():
        return sorted(
            int(row[0])
            for path in Path(output).rglob("*.csv")
            for row in csv.reader(path.open())
        )

    def fail_after_two_files(spark, source, target):
        if (
            target.startswith(f"{output}/part-")
            and len(list(Path(output).glob("part-*"))) == 2
        ):
            raise OSError("storage is unavailable")
        original_move(spark, source, target)

    feed = Feed(spark, output)
    original_move = files.move
    notes = Path(output, "notes.md")
    success_marker = Path(output, "_SUCCESS")
    feed.replace(spark.range(5, numPartitions=3), write_csv)
    notes.write_text("kept by someone else")
    feed.replace(spark.range(10, 12, numPartitions=1), write_csv)
    feed.write(spark.range(20, 30), write_csv)
    assert read_csv_ids() == [10, 11] and success_marker.exists()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(files, "move", fail_after_two_files)
        feed.replace(spark.range(30, 34, numPartitions=4), write_csv)
    assert not success_marker.exists()
    feed.replace(spark.range(40, 42), write_csv)
    assert read_csv_ids() == [40, 41] and success_marker.exists() and notes.exists()


def test_list_documents_round_trip_without_precision_loss(spark, output):
    scores = [1 / 3, -1e-20]
    schema = "subsr_id bigint, program_ids array<bigint>, scores array<double>"
    lists_df = make_dataframe(
        spark, schema, [(HUGE_ID, [HUGE_ID, 0], scores), (1, [], [])]
    )
    list_documents.write_list_documents(lists_df, output)
    (document,) = [
        json.loads(line)
        for path in Path(output).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    data = [[HUGE_ID, scores[0]], [0, scores[1]]]
    assert document == {
        "subsr_id": HUGE_ID,
        "columns": ["program_id", "pred_rating"],
        "index": [0, 1],
        "data": data,
    }
    entries = [(HUGE_ID, index, *entry) for index, entry in enumerate(data)]
    assert rows(list_documents.read_list_documents(spark, [output])) == entries


def test_metric_history_extends_series_with_one_point_per_week_in_order(
    spark, tmp_path
):
    series_path = tmp_path / "map.json"
    series_path.write_text(
        json.dumps({"columns": [["MAP(2023.08.01)"]], "values": [[0.9]]})
    )
    for week, value in [(41, 0.5), (40, None), (41, 0.25)]:
        MetricHistory(spark, str(tmp_path)).record(week, {"map_at_k": value})
    assert json.loads(series_path.read_text()) == {
        "columns": [["MAP(2023.08.01)"]],
        "values": [[0.9], [None], [0.25]],
    }
    assert MetricHistory(spark, str(tmp_path)).last_finished() == (41, None)


@pytest.fixture(scope="module")
def storable(awkward):
    """Return the edge-case sources with non-finite numbers set to null, since the database cannot store them."""
    finite_columns = {
        name: F.when(F.abs(name) < 1e9, F.col(name))
        for name in ("use_tms", "disp_rtm_sec")
    }
    return awkward.replacing(
        {"vods_sumut": awkward.watches.withColumns(finite_columns)}
    )


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    root = scratch.get_checkpoint_root(spark).removeprefix("file:")
    assert all(
        root in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.releasing_scratch(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_files)
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert scratch.materialize(outer_df).count() == 3
