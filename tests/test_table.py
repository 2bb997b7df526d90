import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from lakerefine.sources.files import OPEN_COST_SETTING
from lakerefine.sources.literal import create_local_df
from lakerefine.sources.table import RefusedBatch, SchemaMismatch, Table
from tests.support import assert_rows, list_data_files, settings

SCHEMA = (
    StructType()
    .add("month", IntegerType())
    .add("year", IntegerType())
    .add("amount", DoubleType())
)
ROWS = [(1, 2023, 1.0), (1, 2024, 2.0), (2, 2024, 3.0), (None, None, 4.0)]


@pytest.fixture
def frame(spark):
    return lambda rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def by_month(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ("month",))
    table.replace_partitions(frame(ROWS))
    return table


@pytest.fixture
def flat(spark, tmp_path, frame):
    table = Table(spark, (tmp_path / "table").as_uri(), SCHEMA)
    table.overwrite(frame(ROWS))
    return table


def inject_write_failure(df):
    return df.withColumn(
        "amount", F.expr("if(amount = 3, raise_error('disk full'), amount)")
    )


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [
        ("month", "int"),
        ("year", "int"),
        ("amount", "double"),
    ]
    assert table.read().isEmpty()


def test_read_returns_complete_partitions_in_declared_column_order(by_month):
    assert_rows(by_month.read(), ROWS)
    assert_rows(by_month.read([(2,), (None,)]), ROWS[2:])
    assert_rows(by_month.read([]), [])


def test_replace_partitions_preserves_other_partition_files(by_month, frame, tmp_path):
    january_files = list_data_files(tmp_path / "table/month=1")
    versions_before = by_month.versions()
    assert by_month.versions() == versions_before
    by_month.replace_partitions(frame([(2, 2024, 9.0)]))
    assert_rows(by_month.read(), [*ROWS[:2], (2, 2024, 9.0), ROWS[3]])
    assert list_data_files(tmp_path / "table/month=1") == january_files
    assert by_month.versions() != versions_before


@pytest.mark.parametrize("open_cost, large_files", [(None, 4), ("4m", 1)])
def test_rewrite_distributes_large_files_across_tasks_unless_open_cost_is_set(
    spark, tmp_path, open_cost, large_files
):
    ids_df = spark.range(400_000, numPartitions=4).union(
        spark.range(28, numPartitions=28)
    )
    df = ids_df.selectExpr(
        "1 AS month", "2024 AS year", "double(xxhash64(id)) AS amount"
    )
    table = Table(spark, str(tmp_path), SCHEMA, ("month",))
    table.replace_partitions(df)
    conf_overrides = {OPEN_COST_SETTING: open_cost} if open_cost else {}
    with settings(spark, {"spark.sql.files.minPartitionNum": 8, **conf_overrides}):
        table.replace_partitions(table.read())
        assert spark.conf.get(OPEN_COST_SETTING, None) == open_cost
    assert (
        sum(file.stat().st_size > 100_000 for file in list_data_files(tmp_path))
        == large_files
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_clear_partitions_ignores_session_overwrite_mode(spark, by_month, mode):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        by_month.clear_partitions([(1,), (None,)])
    assert_rows(by_month.read(), [ROWS[2]])


def test_replace_where_preserves_other_years_in_partition(by_month, frame):
    by_month.replace_where(frame([(1, 2024, 7.0)]), year=2024, month=1)
    assert_rows(by_month.read(), [ROWS[0], (1, 2024, 7.0), *ROWS[2:]])


def test_replace_where_with_empty_batch_deletes_matching_rows(by_month, frame):
    by_month.replace_where(frame([]), year=2024)
    assert_rows(by_month.read(), [ROWS[0], ROWS[3]])


def test_replace_where_rejects_rows_not_matching_predicate(by_month, frame):
    with pytest.raises(RefusedBatch, match="outside"):
        by_month.replace_where(frame([(2, 2024, 7.0)]), year=2024, month=1)
    assert_rows(by_month.read(), ROWS)


def test_overwrite_accepts_rows_read_from_same_table(flat, tmp_path):
    flat.overwrite(flat.read().filter("amount > 2"))
    assert_rows(flat.read(), ROWS[2:])
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_failed_overwrite_preserves_existing_rows(flat, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        flat.overwrite(inject_write_failure(flat.read()))
    assert_rows(flat.read(), ROWS)
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_failed_partition_write_preserves_existing_rows(by_month):
    with pytest.raises(Exception, match="disk full"):
        by_month.replace_partitions(inject_write_failure(by_month.read()))
    assert_rows(by_month.read(), ROWS)


def test_staged_rows_survive_failed_copy_to_target(flat, frame, monkeypatch):
    original_write = Table._write

    def fail_target_write(table, df, location, mode):
        original_write(
            table,
            inject_write_failure(df) if location.uri == flat.path else df,
            location,
            mode,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Table, "_write", fail_target_write)
        flat.overwrite(frame(ROWS[1:]))
    assert_rows(flat.read(), ROWS[1:])
    flat.overwrite(flat.read().filter("amount > 2"))
    assert_rows(flat.read(), ROWS[2:])


def test_read_ignores_partially_committed_copy_to_target(flat, frame, monkeypatch):
    original_write = Table._write

    def simulate_partial_commit(table, df, location, mode):
        if location.uri != flat.path:
            return original_write(table, df, location, mode)
        no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        df.limit(1).write.options(**no_marker_options).parquet(flat.path, "overwrite")
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Table, "_write", simulate_partial_commit)
        flat.overwrite(frame(ROWS[1:]))
    assert_rows(flat.read(), ROWS[1:])


def test_overwrite_rejects_non_parquet_directory(spark, tmp_path, frame):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="something other than a Parquet table"):
        Table(spark, str(tmp_path), SCHEMA).overwrite(frame(ROWS))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_overwrite_enforces_stored_schema_over_declared_schema(spark, flat):
    missing_year_df = flat.read().drop("year")
    with pytest.raises(SchemaMismatch, match="year int"):
        Table(spark, flat.path, missing_year_df.schema).overwrite(missing_year_df)
    assert_rows(flat.read(), ROWS)
