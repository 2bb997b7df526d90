from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from lakerefine.sources.keyed_table import KeyedTable, DuplicateKeys
from lakerefine.sources.literal import create_local_df
from lakerefine.sources.table import SchemaMismatch
from tests.merge_model import KEYS, SCHEMA, reference_merge, random_batches
from tests.support import assert_rows, list_data_files, disable_broadcast_joins


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA).coalesce(2)


@pytest.fixture
def new_table(spark, tmp_path):
    def create_table(partition_by=("shelf",), **options):
        path = str(tmp_path / "table")
        return KeyedTable(spark, path, SCHEMA, partition_by, keys=KEYS, **options)

    return create_table


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    "partition_by, keys_fix_partition, broadcast",
    [
        ((), False, True),
        (("shelf",), True, True),
        (("shelf",), False, True),
        (("shelf",), False, False),
    ],
)
def test_upsert_matches_reference_merge(
    spark, new_table, frame, partition_by, keys_fix_partition, broadcast, null_safe
):
    table = new_table(
        partition_by, keys_fix_partition=keys_fix_partition, null_safe=null_safe
    )
    batches = random_batches(f"{broadcast} {null_safe}", keys_fix_partition)
    with nullcontext() if broadcast else disable_broadcast_joins(spark):
        for batch in batches:
            table.upsert(frame(*batch), check_keys=False)
    assert_rows(table.read(), reference_merge(batches, null_safe))


def test_upsert_does_not_rewrite_unaffected_partitions(new_table, frame, tmp_path):
    table = new_table()
    table.upsert(frame((1, 1, 1, 10), (2, 1, 2, 20)))
    files_before = list_data_files(tmp_path / "table/shelf=1")
    assert table.upsert(frame((2, 1, 2, None))) == {(2,)}
    assert list_data_files(tmp_path / "table/shelf=1") == files_before
    assert_rows(table.read(), [(1, 1, 1, 10), (2, 1, 2, None)])


def test_upsert_clears_partition_when_its_last_row_moves(new_table, frame):
    table = new_table()
    table.upsert(frame((1, 1, None, 10), (2, 1, 2, 20)))
    assert table.upsert(frame((1, 1, 3, 11))) == {(None,), (3,)}
    assert_rows(table.read(), [(1, 1, 3, 11), (2, 1, 2, 20)])


@pytest.mark.parametrize("keys_fix_partition", [False, True])
def test_deletes_can_shrink_or_empty_a_partition(new_table, frame, keys_fix_partition):
    table = new_table(keys_fix_partition=keys_fix_partition)
    table.upsert(frame((1, 1, 1, 10), (2, 1, 2, 20), (2, 2, 2, 21)))
    changes_df = frame((1, 1, 1, None), (2, 1, 2, 0), (3, 1, 3, 30), (4, 1, 4, 0))
    table.upsert_or_delete(changes_df, keep=F.col("amount") > 0)
    assert_rows(table.read(), [(2, 2, 2, 21), (3, 1, 3, 30)])


def test_upsert_if_greater_ignores_rows_with_lower_ordering_value(new_table, frame):
    table = new_table(null_safe=True)
    table.upsert_if_greater(
        frame((1, None, 1, 5), (2, 1, 2, 5), (3, 1, 3, 5)), ["amount"]
    )
    for _ in range(2):
        late_df = frame((1, None, 4, 4), (2, 1, 5, 6), (2, 1, 2, 1), (3, 1, 3, 4))
        table.upsert_if_greater(late_df, ["amount"])
        assert_rows(table.read(), [(1, None, 1, 5), (2, 1, 5, 6), (3, 1, 3, 5)])


def test_dropped_duplicate_does_not_mask_partition_change(new_table, frame):
    table = new_table()
    table.upsert(frame((1, 1, 1, 10)))
    table.upsert_deduped(frame((1, 1, 1, 11), (1, 1, 2, 12)), ["amount"])
    assert_rows(table.read(), [(1, 1, 2, 12)])


def test_next_write_completes_interrupted_partition_swap(new_table, frame, tmp_path):
    # Simulate a crash mid-swap: partition 1 is swapped, 2 is removed, 3 still has its old data.
    table = new_table(keys_fix_partition=True)
    table.upsert(frame((1, 1, 1, 11), (3, 1, 3, 30)))
    staged_df = frame((2, 1, 2, 21), (2, 2, 2, 22), (3, 1, 3, 31))
    staged_df.write.parquet(
        str(tmp_path / "table/.spark-staging-1"), partitionBy="shelf"
    )
    for batch in ([(2, 2, 2, 23)], [(1, 1, 1, 12)]):
        table.upsert(frame(*batch))
    assert_rows(
        table.read(), [(1, 1, 1, 12), (2, 1, 2, 21), (2, 2, 2, 23), (3, 1, 3, 31)]
    )


def test_invalid_batches_are_rejected_before_writing(new_table, frame, tmp_path):
    table = new_table()
    batch_df = frame((1, 1, 1, 10))
    table.upsert(batch_df)
    files_before = list_data_files(tmp_path)
    for mismatched_df in (
        batch_df.drop("amount"),
        batch_df.withColumn("extra", F.lit(1)),
        batch_df.withColumn("amount", F.lit(1.5)),
    ):
        with pytest.raises(SchemaMismatch):
            table.upsert(mismatched_df)
    with pytest.raises(DuplicateKeys):
        table.upsert(batch_df.union(batch_df))
    assert list_data_files(tmp_path) == files_before


def test_null_keys_are_duplicates_only_when_null_safe(new_table, frame):
    duplicate_rows = [(1, None, 1, 10)] * 2
    with pytest.raises(DuplicateKeys):
        new_table(null_safe=True).upsert(frame(*duplicate_rows))
    new_table().upsert(frame(*duplicate_rows))
    assert_rows(new_table().read(), duplicate_rows)


def test_columns_are_matched_by_name(new_table, frame):
    table = new_table()
    table.upsert(frame((1, 1, 1, 10)))
    table.upsert(frame((2, 3, 1, 20)).select("amount", "shelf", "line", "id"))
    assert_rows(table.read(), [(1, 1, 1, 10), (2, 3, 1, 20)])


def test_many_partitions_option_writes_one_file_per_small_partition(
    spark, new_table, tmp_path
):
    df = spark.range(200, numPartitions=8).selectExpr(
        "int(id) AS id", "1 AS line", "int(id % 5) AS shelf", "0 AS amount"
    )
    new_table(many_partitions=True).upsert(df)
    assert len(list_data_files(tmp_path)) == 5
