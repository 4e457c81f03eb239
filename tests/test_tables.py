import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from streamgauge.storage import scratch
from streamgauge.storage.folders import Folder
from streamgauge.storage.tables import (
    AppendTable,
    KeyedTable,
    PartitionedKeyedTable,
    SnapshotTable,
)
from tests.building import collect_sorted_rows

SCHEMA = "name STRING, total BIGINT"


def make_totals_df(spark, **values):
    rows_sql = ", ".join(f"('{name}', {total}L)" for name, total in values.items())
    return spark.sql(f"VALUES {rows_sql}").toDF("name", "total")


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, batch_df in [
        (0, make_totals_df(spark, a=1)),
        (0, make_totals_df(spark, a=1)),
        (2, make_totals_df(spark, b=2)),
    ]:
        table.append(batch_df, batch_id)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == [("a", 1, 0), ("b", 2, 2)]
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).replace(make_totals_df(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "'b' AS name", "if(id = 99, raise_error('lost'), id) AS total"
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_snapshot_table_expires_only_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(make_totals_df(spark, earlier_run=0))
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(1, 6):
        table.replace(make_totals_df(spark, a=version))
    assert table.batches() == [0, 3, 4, 5]
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [("a", 5)]
    assert collect_sorted_rows(table.read(before=5)) == [("a", 4)]


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], SCHEMA, compact_every=3)
    expected = {}
    for batch_id in range(8):
        updates = {"every": batch_id, f"key{batch_id % 5}": batch_id}
        expected_before = expected
        expected = expected | updates
        table.upsert(make_totals_df(spark, **updates), batch_id)
        table.upsert(make_totals_df(spark, **updates), batch_id)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=batch_id)) == sorted(
            expected_before.items()
        )
    assert table.batches() == [3, 4, 5, 6, 7]

    reopened_table = KeyedTable(spark, str(tmp_path), ["name"])
    assert collect_sorted_rows(
        reopened_table.read(keys=make_totals_df(spark, key3=0, key2=0, unknown=0))
    ) == [("key2", 7), ("key3", 3)]


def generate_totals_df(spark, start: int, end: int, version: int):
    return spark.range(start, end, 1, 1).selectExpr(
        "md5(string(id)) AS name", f"{version}L AS total"
    )


def test_many_small_upserts_do_not_rewrite_or_shuffle_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], SCHEMA, compact_bytes=1 << 20)
    table.upsert(generate_totals_df(spark, 0, 100_000, 0), 0)
    table.upsert(generate_totals_df(spark, 0, 1, 1), 1)
    base_files = set(tmp_path.glob("snapshots/*/*.parquet"))
    for batch_id in range(2, 202):
        table.upsert(
            generate_totals_df(spark, batch_id, batch_id + 2, batch_id), batch_id
        )

    snapshot_files = set(tmp_path.glob("snapshots/*/*.parquet"))
    assert table.layers() == [1, 201] and base_files < snapshot_files
    assert (
        sum(file.stat().st_size for file in snapshot_files - base_files)
        < sum(file.stat().st_size for file in base_files) / 100
    )
    current_df = KeyedTable(spark, str(tmp_path), ["name"]).read()
    expected = {0: 100_000 - 202, **dict.fromkeys(range(1, 201), 1), 201: 2}
    assert dict(current_df.groupBy("total").count().collect()) == expected
    base_side_plan = (
        current_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("BroadcastExchange")[0]
    )
    assert "FileScan" in base_side_plan and "Exchange" not in base_side_plan


def test_layers_are_compacted_into_base_at_size_threshold(spark, tmp_path):
    expected, layer_history = {}, []
    for batch_id, row_count in enumerate(
        [30_000, 10, 2_000, 2_000, 10, 10, 1_500, 1_500, 7_000, 7_000]
    ):
        # Create a new instance for each upsert to simulate a restart.
        table = KeyedTable(spark, str(tmp_path), ["name"], SCHEMA, compact_every=2)
        updates_df = generate_totals_df(
            spark, batch_id * 1_000, batch_id * 1_000 + row_count, batch_id
        )
        table.upsert(
            updates_df.union(spark.sql(f"SELECT string(NULL), {batch_id}L")), batch_id
        )
        expected |= dict(updates_df.collect()) | {None: batch_id}
        if batch_id % 2:
            layer_history.append(table.layers())
        if batch_id in (4, 5, 9):
            assert sorted(
                table.read().collect(), key=lambda row: row.name or ""
            ) == sorted(expected.items(), key=lambda row: row[0] or "")
    assert layer_history == [[1], [1, 3], [1, 3, 5], [1, 7], [9]]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir = scratch.create_scratch_folder(spark, "work")
    second_dir = scratch.create_scratch_folder(spark, "work")
    assert first_dir.path != second_dir.path and first_dir.exists()
    assert Path(first_dir.path).parent == Path(checkpoint_dir)

    materialized_df = scratch.materialize(make_totals_df(spark, a=1))
    assert collect_sorted_rows(materialized_df) == [("a", 1)] and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(fake_yarn_session, "work")


def test_require_shared_rejects_local_folder_unreadable_by_executors(
    spark, tmp_path, monkeypatch
):
    scratch.require_shared(spark.sparkContext, str(tmp_path / "mounted"))
    original_write_text = Folder.write_text

    def write_corrupted_text(file: Folder, text: str) -> None:
        original_write_text(file, text)
        Path(file.path).write_text("made-up other content, which fails the checksum")

    monkeypatch.setattr(Folder, "write_text", write_corrupted_text)
    with pytest.raises(RuntimeError, match="don't share"):
        scratch.require_shared(spark.sparkContext, str(tmp_path / "private"))


def test_append_table_read_ignores_uncommitted_writes_and_does_not_fetch_folder_names(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    make_totals_df(spark, unfinished=0).write.parquet(
        str(tmp_path / "table" / "_pending-1")
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (9, 10):
        table.append(make_totals_df(spark, a=batch_id), batch_id)
    monkeypatch.delattr(Folder, "names")
    assert set(map(tuple, table.read().collect())) == {("a", 9, 9), ("a", 10, 10)}


def test_materialize_cleans_up_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    materialized_df = scratch.materialize(
        spark.range(1_000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert collect_sorted_rows(materialized_df) == [(digit, 100) for digit in range(10)]


def test_materialize_stages_deletes_only_intermediate_results(spark):
    source_df = scratch.materialize(make_totals_df(spark, a=1))
    materialized_dfs = []

    def check_files_exist() -> list[bool]:
        return [
            Path(df.inputFiles()[0].removeprefix("file://")).exists()
            for df in materialized_dfs
        ]

    def double_totals(df):
        materialized_dfs.extend(
            [df, scratch.materialize(df.selectExpr("name", "2 * total AS total"))]
        )
        assert check_files_exist()[-2:] == [True, True]
        return materialized_dfs[-1]

    assert collect_sorted_rows(
        scratch.materialize_stages(source_df, [double_totals] * 3)
    ) == [("a", 8)]
    assert check_files_exist() == [True] + [False] * 5


def test_partitions_are_bucketed_into_fixed_number_of_slots(spark, tmp_path):
    def open_table(slots: int = 5) -> PartitionedKeyedTable:
        return PartitionedKeyedTable(
            spark, str(tmp_path), ["id"], "id BIGINT, version INT", "id", 2, slots
        )

    table, expected = open_table(), {}
    for version, id_range in enumerate(
        [(-500, 500, 1), (0, 900, 3), (-1_003, 1_000, 5), (7, 8, 1), (-2, 2, 1)]
    ):
        table.upsert(
            spark.range(*id_range).selectExpr("id", f"{version} AS version"), version
        )
        expected |= dict.fromkeys(range(*id_range), version)

    assert [
        len(list(tmp_path.glob(f"snapshots/batch={batch_id}/slot_*")))
        for batch_id in (1, 3)
    ] == [5, 1]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(open_table().read())
        == sorted(expected.items())
    )
    partition_values = [-498, -4, 1, 7, 897]
    assert collect_sorted_rows(
        open_table().read(partitions=[*partition_values, 10**15])
    ) == [(value, expected[value]) for value in partition_values]
    assert collect_sorted_rows(table.read(partitions=[])) == []
    with pytest.raises(ValueError, match="laid out by slot_of_5"):
        open_table(slots=7).read()
