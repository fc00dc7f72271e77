"""Test published tables and scratch storage."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelkin.concurrency import parallel_map
from reelkin.sources.files import StoredPath
from reelkin.sources.published import BatchTable, KeyedTable, SnapshotTable
from reelkin.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import assert_same_rows, count_scanned_rows, session_settings


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert snapshot_table.read().count() == 0
    snapshot_table.publish(spark.range(2))
    spark.range(50).write.parquet(snapshot_table.folder(1))
    assert snapshot_table.read().count() == 2
    snapshot_table.publish(spark.range(3))
    assert (snapshot_table.version(), snapshot_table.read().count()) == (1, 3)


def test_retention_removes_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    reopened_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(SnapshotTable.KEPT_VERSIONS + 1):
        reopened_table.publish(spark.range(1))
    assert reopened_table.numbers() == [0, *range(2, SnapshotTable.KEPT_VERSIONS + 2)]


def test_batch_append_is_idempotent_across_replays_compactions_and_restarts(
    spark, tmp_path
):
    def open_totals_table():
        return BatchTable(
            spark,
            str(tmp_path),
            "id bigint",
            lambda df: df.agg(F.sum("id").alias("id")),
            2,
        )

    for batch_ids in ([0, 1, 1, 2, 3], [3, 4, 0]):
        table = open_totals_table()
        for batch_id in batch_ids:
            table.append(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert_same_rows(open_totals_table().read(), [(11111,)])
    assert open_totals_table().entries().count() == 2


def test_keyed_table_lookup_uses_data_skipping(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        keyed_table.append(
            spark.range(400_000).select((F.col("id") % 1000).alias("id")), 0
        )
    pruned_df = keyed_table.entries_near(spark.range(7, 8))
    assert (
        pruned_df.filter("id = 7").count() == 400
        and pruned_df.count() <= 1200
        and 0 < count_scanned_rows(pruned_df) < 100_000
    )


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    original_conf = spark.conf.getAll
    intermediate_files = []

    def compute_total():
        intermediate_df = materialize(spark.range(5))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.agg(F.sum("id").alias("total"))

    assert_same_rows(materialize_with_cleanup(spark, compute_total), [(10,)])
    assert (
        not any(StoredPath(spark, file).exists() for file in intermediate_files)
        and spark.conf.getAll == original_conf
    )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    assert scratch_path(spark, "x").startswith(get_checkpoint_folder(spark))
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            df.inputFiles()[0]
            for df in parallel_map(spark, materialize, [spark.range(1), spark.range(2)])
        ]
        assert all(StoredPath(spark, file).exists() for file in files)
    assert not any(StoredPath(spark, file).exists() for file in files)
    assert outer_scope_df.count() == 3
