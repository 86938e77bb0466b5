import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from eventlearn.sources.folders import (
    JobOutput,
    Scratch,
    scratch_scope,
    get_shared_root,
    write_table,
)
from eventlearn.sources.store import Store, Table
from tests.helpers import assert_rows_equal

GROUPS = Table("groups", "key int, value int", key=("key",))
JOURNAL = Table("journal", "entry int")


def create_df(spark, rows, columns):
    values_sql = ", ".join(f"({', '.join(map(str, row))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows({columns})")


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventlearn.sources.store.MERGED_AT_ONCE", 2)
    rng, expected = random.Random(3), {}
    for version in range(9):
        store = Store(spark, str(tmp_path), [GROUPS, JOURNAL])
        rows = [(rng.randrange(8), 10 * version + i) for i in range(4)]
        deleted_keys = [(rng.randrange(8),), (rows[0][0],)]
        with store.commit() as commit:
            commit.upsert(
                GROUPS,
                create_df(spark, rows, "key, value"),
                clear=create_df(spark, deleted_keys, "key"),
            )
            if version % 2:
                commit.append(JOURNAL, create_df(spark, [(version,)], "entry"))
        expected |= {
            key: [row for row in rows if row[0] == key]
            for key, *_ in deleted_keys + rows
        }
        assert_rows_equal(store.read(GROUPS), sum(expected.values(), []))
    assert_rows_equal(store.read(JOURNAL), [(1,), (3,), (5,), (7,)])
    assert len({Path(file).parent for file in store.read(GROUPS).inputFiles()}) == 2
    assert len({Path(file).parent for file in store.read(JOURNAL).inputFiles()}) == 1


@pytest.mark.parametrize(
    "ids",
    [[54_321], [3, 50_000, 99_999], [], range(500, 700, 2), range(20_000, 32_000)],
)
def test_read_by_ids_prunes_scan(spark, tmp_path, ids):
    store = Store(spark, str(tmp_path), [JOURNAL])
    with store.commit() as commit:
        commit.append(
            JOURNAL,
            spark.range(400_000, numPartitions=2).selectExpr(
                "int(id * 7919 % 100000) AS entry"
            ),
        )
    ids_df = spark.createDataFrame(pa.table({"entry": pa.array(ids, pa.int32())}))
    result = store.read(JOURNAL, store.around(ids_df, "entry"))
    assert sum(entry in ids for (entry,) in result.collect()) == 4 * len(ids)
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4 * len(ids) + 20_000


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path), [GROUPS, JOURNAL])
    with pytest.raises(OSError), store.commit() as commit:
        commit.append(JOURNAL, create_df(spark, [(1,)], "entry"))
        raise OSError("simulated crash")
    reopened_store = Store(spark, str(tmp_path), [GROUPS, JOURNAL])
    assert reopened_store.version == 0 and reopened_store.read(JOURNAL).isEmpty()


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        Store(spark, str(tmp_path), [JOURNAL]) for _ in range(2)
    )
    with first_writer.commit():
        pass
    with pytest.raises(RuntimeError, match="Another job"), second_writer.commit():
        pass


def test_existing_output_is_replaced_only_with_overwrite(spark, tmp_path):
    JobOutput(spark, str(tmp_path)).save("table", spark.range(1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        JobOutput(spark, str(tmp_path)).save("table", spark.range(2))
    assert (
        JobOutput(spark, str(tmp_path), overwrite=True)
        .save("table", spark.range(3))
        .count()
        == 3
    )


def test_directory_with_unrelated_files_is_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="notes.txt"):
            write_table(spark.range(1), str(path), overwrite=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    outer_df = Scratch(spark).save(spark.range(1))
    with scratch_scope():
        scoped_df = Scratch(spark).save(outer_df)
    assert (
        not Path(urlparse(scoped_df.inputFiles()[0]).path).exists()
        and outer_df.count() == 1
    )


def test_scratch_writes_under_shared_root_and_deletes_only_its_own_tables(
    spark, tmp_path
):
    external_df = JobOutput(spark, str(tmp_path)).save("table", spark.range(1))
    scratch = Scratch(spark)
    scratch_df = scratch.save(external_df)
    scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    assert scratch_file.is_relative_to(urlparse(get_shared_root(spark)).path)
    scratch.release(scratch_df, external_df)
    assert not scratch_file.exists() and external_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
