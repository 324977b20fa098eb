from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postlens.sources import small
from postlens.sources.deliveries import split_into_deliveries
from postlens.sources.files import make_temporary_folder
from postlens.sources.incremental import IncrementalTable
from postlens.sources.scratch import materialize, get_checkpoint_folder
from postlens.sources.tables import write_table


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_batch_writes_are_idempotent_before_and_after_compaction(spark, output):
    table = IncrementalTable(spark, output, totals, fan_in=3)
    for batch_no in (0, 1, 1, 2, 0, 2, 3):
        table.add(spark.range(batch_no + 1).withColumn("n", F.lit(1)), batch_no)
    assert dict(table.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "000000000002-snapshot",
        "000000000003-changes",
    }


def test_append_only_table_reads_from_compacted_parts(spark, output):
    table = IncrementalTable(spark, output, fan_in=2)
    for batch_no in range(11):
        table.add(spark.range(batch_no, batch_no + 1), batch_no)
    assert sorted(row.id for row in table.read().collect()) == list(range(11))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "000000000007-snapshot",
        "000000000009-since-000000000008",
        "000000000010-changes",
    }


def test_failed_batch_leaves_table_readable_and_can_be_retried(spark, output):
    table = IncrementalTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(3), 0)
    with pytest.raises(PySparkException):
        table.add(
            spark.range(3, 99).selectExpr(
                "if(id = 98, raise_error('stopped'), id) AS id"
            ),
            1,
        )
    # Simulate a partial file left behind by an interrupted write.
    partial_file = Path(output, "000000000001-changes", "part-00000.parquet")
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_text("PAR1")
    assert (table.read().count(), table.next_batch_no()) == (3, 1)
    table.add(spark.range(3, 99), 1)
    assert table.read().count() == 99


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes_path = tmp_path / "answers.parquet" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path), "answers")
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))
    assert notes_path.read_text() == "keep me"


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("limit", "value"), [("BROADCAST_ROWS", 9), ("BROADCAST_BYTES", 79)]
)
def test_pin_returns_local_df_only_within_broadcast_limits(
    spark, monkeypatch, limit, value
):
    assert small.pin(spark.range(10)).isLocal()
    monkeypatch.setattr(small, limit, value)
    pinned_df = small.pin(spark.range(10))
    assert not pinned_df.isLocal() and pinned_df.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 9 things"):
        small.collect_bounded(spark.range(10), 9, "things")


@pytest.mark.parametrize("n", [1, 100])
def test_deliveries_contain_each_row_exactly_once(spark, n):
    paths = split_into_deliveries(spark.range(n))
    assert len(paths) == 3
    assert sorted(
        row.id for path in paths for row in spark.read.parquet(path).collect()
    ) == list(range(n))
