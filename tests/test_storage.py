"""Tests for stage table I/O, dataset directories and upserts into partitioned tables."""

import math

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fundsieve.manifest import Manifest
from fundsieve.plans.stages import write_ranks, write_scores
from fundsieve.scratch import (
    drop_materialized,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_root,
)
from fundsieve.sources.datasets import read_dataset
from fundsieve.sources.files import Location, encode_folder_name
from fundsieve.sources.partitioned import PartitionedTable
from fundsieve.sources.tables import (
    create_literal_df,
    read_table,
    overwrite_partitions,
    write_table,
)
from tests.builders import get_data_file_mtimes
from tests.compare import assert_rows_equal

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    '\\"',
    "a\\",
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
]
EDGE_CASE_STRINGS += ["007", "null", "NA", "É\x85", '\0"', "x" * 200_000]
ROW_SCHEMA = "id int, value string, period string"


@pytest.mark.parametrize("name", ["table.csv", "table.parquet"])
def test_write_table_round_trips_and_overwrites_existing_table(spark, tmp_path, name):
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, None] * 4
    rows = [
        (text, 2**60 + n, numbers[n], None) for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_literal_df(
        spark, rows, "text string, n bigint, x double, nothing double"
    )
    path = f"{tmp_path}/new folder/{name}"
    write_table(df.union(df), path)
    assert write_table(df, path) == len(rows)
    stored_df = read_table(spark, path)
    assert stored_df.dtypes == df.dtypes
    assert [tuple(row) for row in stored_df.orderBy("n").collect()] == rows


def test_external_csv_key_columns_are_read_as_strings(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        "FUND,period,size\r\n007,202501,1.5\r\n008,202501,\r\n"
    )
    df = read_table(spark, f"{tmp_path}/features.csv", ["fund", "period"])
    assert_rows_equal(df, [("007", "202501", 1.5), ("008", "202501", None)])


@pytest.mark.parametrize(
    ("stage", "section", "ranking"),
    [
        (
            write_scores,
            {"score": {"big": {"type": "zscore", "args": {"feature": "size"}}}},
            "big",
        ),
        (write_ranks, {"profile": {"bold": {"size": 1}}}, "score_bold"),
    ],
)
def test_stage_preserves_csv_keys_not_declared_in_manifest(
    spark, tmp_path, stage, section, ranking
):
    (tmp_path / "in.csv").write_text(
        "fund,reference_date,size\n007,202501,10\n07,202501,9\n"
    )
    stage(
        spark, f"{tmp_path}/in.csv", Manifest.from_document(section), f"{tmp_path}/out"
    )
    output_df = read_table(spark, f"{tmp_path}/out").orderBy(ranking)
    assert output_df.select("fund", "size").collect() == [("07", 9), ("007", 10)]


def test_parquet_key_and_partition_columns_are_read_as_strings(spark, tmp_path):
    write_table(
        create_literal_df(spark, [(7, "a", "01")], ROW_SCHEMA),
        str(tmp_path),
        ["period"],
    )
    assert_rows_equal(read_table(spark, str(tmp_path), ["id"]), [("7", "a", "01")])


def test_read_table_rejects_incomplete_write(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_write_table_does_not_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_dataset_unions_mixed_formats_by_column_name(spark, tmp_path):
    def write_partition(rows, schema, file_format):
        overwrite_partitions(
            create_literal_df(spark, rows, schema),
            str(tmp_path),
            ["period"],
            file_format,
        )

    write_partition(
        [(text, "b", "01") for text in EDGE_CASE_STRINGS],
        "a string, b string, period string",
        "csv",
    )
    write_partition([("b", "a", "02")], "b string, a string, period string", "csv")
    write_partition([(3, "03")], "a int, period string", "parquet")
    write_partition([("b", "a/b: c")], "b string, period string", "parquet")
    expected = [(text, "b", "01") for text in EDGE_CASE_STRINGS]
    expected += [("a", "b", "02"), ("3", None, "03"), (None, "b", "a/b: c")]
    assert_rows_equal(
        read_dataset(spark, str(tmp_path)).select("a", "b", "period"), expected
    )


@pytest.mark.parametrize("prefix", ["period=", "year/"])
def test_read_dataset_loads_external_files_and_prefers_parquet_over_csv(
    spark, tmp_path, prefix
):
    for period in ("01", "02"):
        partition_dir = tmp_path / f"{prefix}{period}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "data.csv").write_text(f"period,id\n{period},007\n")
    pd.DataFrame({"id": ["008"], "period": ["02"]}).to_parquet(
        partition_dir / "data.parquet"
    )
    df = read_dataset(spark, str(tmp_path))
    assert_rows_equal(df.select("id", "period"), [("007", "01"), ("008", "02")])


def test_read_dataset_reconciles_column_types_across_parquet_partitions(
    spark, tmp_path
):
    row_by_period = {
        "01": ("007", 1, None),
        "02": (None, None, None),
        "03": (8, 2.5, None),
    }
    for period, row in row_by_period.items():
        (tmp_path / f"period={period}").mkdir()
        pandas_df = pd.DataFrame([row], columns=["id", "value", "unused"])
        pandas_df.to_parquet(tmp_path / f"period={period}/data.parquet")
    df = read_dataset(spark, str(tmp_path)).select("period", "id", "value", "unused")
    assert_rows_equal(
        df, [("01", "007", 1.0, None), ("02", None, None, None), ("03", "8", 2.5, None)]
    )


def test_read_dataset_handles_different_csv_headers_in_one_directory(spark, tmp_path):
    for name, text in {
        "a[1].csv": "x,y\n1,2\n",
        "b.csv": "y,x\n4,3\n",
        "c.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        read_dataset(spark, str(tmp_path)).select("x", "y"), [("1", "2"), ("3", "4")]
    )


@pytest.mark.parametrize("folder", ["absent", "."])
def test_read_dataset_raises_for_missing_or_empty_dataset(spark, tmp_path, folder):
    (tmp_path / "period=01").mkdir()
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, f"{tmp_path}/{folder}")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path))
    rows = [(1, "old", "01"), (2, "old", "02"), (3, "old", "02")]
    partitioned_table.upsert(create_literal_df(spark, rows, ROW_SCHEMA), ["id"])
    return partitioned_table


def test_upsert_replaces_rows_by_key_without_rewriting_other_partitions(
    spark, tmp_path, table
):
    mtimes_before = get_data_file_mtimes(tmp_path / "period=01")
    for _ in range(2):
        table.upsert(
            create_literal_df(spark, [(2, "new", "02"), (4, "new", "03")], ROW_SCHEMA),
            ["id"],
        )
    expected = [(1, "old", "01"), (2, "new", "02"), (3, "old", "02"), (4, "new", "03")]
    assert_rows_equal(table.read(), expected)
    assert get_data_file_mtimes(tmp_path / "period=01") == mtimes_before


def test_upsert_recovers_from_crash_during_commit_without_data_loss(
    spark, table, monkeypatch
):
    def write_partially_and_crash(self, df):
        overwrite_partitions(df.where("id = 2"), self.path, ["period"])
        raise SystemError("The application is gone.")

    updates_df = create_literal_df(spark, [(2, "new", "02")], ROW_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(PartitionedTable, "replace_partitions", write_partially_and_crash)
        table.upsert(updates_df, ["id"])
    table.upsert(updates_df, ["id"])
    assert_rows_equal(
        table.read(), [(1, "old", "01"), (2, "new", "02"), (3, "old", "02")]
    )


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_shared_root(spark) in file
    assert not Location(spark, file).exists()
    assert outer_df.count() == 3


def test_early_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    intermediate_dfs = []
    result_df = materialize_with_cleanup(
        spark,
        lambda: intermediate_dfs.append(materialize(spark.range(3)))
        or intermediate_dfs[0],
    )
    assert (
        result_df.count() == 3
        and not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    )
    write_table(result_df, str(tmp_path))
    published_df = read_table(spark, str(tmp_path))
    for df in (result_df, published_df):
        drop_materialized(df)
    assert (
        published_df.count() == 3
        and not Location(spark, result_df.inputFiles()[0]).exists()
    )


def test_encode_folder_name_prevents_path_traversal_and_hidden_directories():
    names = [
        encode_folder_name(text)
        for text in ["cda", "..", "a/../b", "_reports", "", "+.."]
    ]
    assert names[0] == "cda" and len(set(names)) == len(names)
    assert all("/" not in name and name[0] not in "._" for name in names)


def test_write_table_scans_large_file_in_small_splits(spark, tmp_path, configure):
    configure({"files.minPartitionNum": "1", "files.maxPartitionBytes": "128MB"})
    hashes_df = spark.range(0, 5_000_000, numPartitions=1).select(
        F.xxhash64("id").alias("hash")
    )
    n_rows = write_table(hashes_df, f"{tmp_path}/hashes")
    scan_df = read_table(spark, f"{tmp_path}/hashes").withColumn(
        "task", F.spark_partition_id()
    )
    write_table(scan_df.groupBy("task").count(), f"{tmp_path}/tasks")
    rows_per_task = [
        count for _, count in read_table(spark, f"{tmp_path}/tasks").collect()
    ]
    assert sum(rows_per_task) == n_rows and max(rows_per_task) < n_rows / 2
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128MB"


def test_default_session_writes_twelve_partitions_without_sorting(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark.newSession()
    session.conf.unset(conf_key)
    writer_limits = []
    original_save = DataFrameWriter.save

    def spy_save(writer, *args):
        writer_limits.append(int(session.conf.get(conf_key)))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    df = session.range(0, 48, numPartitions=1).selectExpr(
        "string(id) AS id", "string(202501 + id % 12) AS period"
    )
    overwrite_partitions(df, str(tmp_path), ["period"], "csv")
    assert_rows_equal(read_dataset(spark, str(tmp_path)), df)
    assert min(writer_limits) > 12 and session.conf.get(conf_key, None) is None
