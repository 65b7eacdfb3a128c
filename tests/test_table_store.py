import random

import pytest
from pyspark.sql.functions import raise_error

from meeplemill.sources import table_store
from meeplemill.sources.table_store import Change, Table, TableStore
from tests.support import create_df, collect_sorted_rows

SCHEMA = "key int, value int"
TABLES = {"left": Table(SCHEMA, ("key",)), "right": Table(SCHEMA, ("key",))}


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path), TABLES)


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(table_store, "MOST_PARTS", 3)
    rng, expected = random.Random(0), {}
    for step in range(10):
        deletes = rng.sample(range(30), 3)
        upserts = dict.fromkeys(rng.sample(range(30), 3 if step else 30), step)
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        deletes_df = create_df(spark, "key int", zip(deletes))
        change = Change(
            upserts=create_df(spark, SCHEMA, upserts.items()), deletes=deletes_df
        )

        assert reopen().commit({"left": change}) == {"left": len(upserts)}
        assert collect_sorted_rows(reopen().read("left")) == sorted(expected.items())
        assert len(reopen().live_paths()) <= 3


def test_expire_deletes_only_parts_created_and_replaced_by_same_writer(
    spark, reopen, tmp_path
):
    reopen().commit({"left": Change(create_df(spark, SCHEMA, [(1, 0)]))})
    store = reopen()
    store.commit({"right": Change(create_df(spark, SCHEMA, [(1, 0)]))})
    for value in range(4):
        store.commit(
            {"left": Change(create_df(spark, SCHEMA, [(1, value)]), replace=True)}
        )
        store.expire(grace=1)
    assert len(list((tmp_path / "left").iterdir())) == 3
    assert (
        collect_sorted_rows(store.read("left")),
        collect_sorted_rows(store.read("right")),
    ) == ([(1, 3)], [(1, 0)])


def test_failed_commit_leaves_all_tables_unchanged(spark, reopen):
    df = create_df(spark, SCHEMA, [(1, 1)])
    reopen().commit({"left": Change(df)})
    failing_df = df.repartition(1).withColumn("value", raise_error("lost").cast("int"))

    with pytest.raises(Exception, match="lost"):
        reopen().commit({"left": Change(deletes=df), "right": Change(failing_df)})

    assert (
        collect_sorted_rows(reopen().read("left")),
        collect_sorted_rows(reopen().read("right")),
    ) == ([(1, 1)], [])


def test_read_does_not_require_table_definitions(spark, reopen, tmp_path):
    for value in (1, 2):
        reopen().commit({"left": Change(create_df(spark, SCHEMA, [(1, value)]))})
    assert collect_sorted_rows(TableStore(spark, str(tmp_path)).read("left")) == [
        (1, 2)
    ]


def test_replayed_batch_is_ignored(spark, reopen):
    for value in (1, 2):
        reopen().commit(
            {"left": Change(create_df(spark, SCHEMA, [(1, value)]))}, batch_id=0
        )
    assert collect_sorted_rows(reopen().read("left")) == [(1, 1)]


def test_stale_writer_cannot_commit(spark, reopen):
    writer, stale_writer = reopen(), reopen()
    writer.commit({"left": Change(create_df(spark, SCHEMA, [(1, 1)]))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"left": Change(replace=True)})
