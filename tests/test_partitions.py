"""Replacing partitions and finding keys in them; erasing hosts (all rows made up for the tests)."""

import datetime as dt
import glob
import os

import pytest

from rivulet.plans.listings.warehouse import ListingsWarehouse
from rivulet.sinks import partitions
from rivulet.sinks.partitions import KeyPartitions, delete_insert_keys, finish_replacement
from rivulet.sinks.tables import write_table
from test_warehouse import RUN, inputs, listing

SCHEMA = "k int, v string, d string"
OLD = [(1, "old", "a"), (1, "old", "b"), (2, "stays", "b"), (None, "old", "c"), (3, "stays", "e"), (4, "stays", "f")]
NEW = [(1, "new", "a"), (None, "new", "d")]
WANT = sorted([*NEW, (2, "stays", "b"), (3, "stays", "e"), (4, "stays", "f")], key=repr)


def stored(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("k", "v", "d").collect()), key=repr)


@pytest.fixture()
def table(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame(OLD, SCHEMA).coalesce(1), path, ["d"])
    return path, KeyPartitions(spark, path, "k", "d", os.path.join(scratch, "keys"))


def test_only_partitions_with_the_keys_are_read(spark, table):
    path, index = table
    assert index.refresh() == ["a", "b", "c", "e", "f"] and index.refresh() == []
    # A file that can't be read stands where no key of the batch is.
    spoiled = glob.glob(f"{path}/d=e/part-*")[0]
    whole = open(spoiled, "rb").read()
    os.remove(f"{path}/d=e/.{os.path.basename(spoiled)}.crc")
    with open(spoiled, "wb") as f:
        f.write(b"made unreadable for the test")
    delete_insert_keys(spark, spark.createDataFrame(NEW, SCHEMA), path, "k", "d", index=index)
    with open(spoiled, "wb") as f:
        f.write(whole)
    assert stored(spark, path) == WANT
    assert index.refresh() == ["a", "b", "c", "d"]
    delete_insert_keys(spark, spark.createDataFrame(NEW, SCHEMA), path, "k", "d", index=index)
    assert stored(spark, path) == WANT


@pytest.mark.parametrize("renames", range(0, 8))
def test_a_stop_while_partitions_are_moved_loses_nothing(spark, table, monkeypatch, renames):
    path, index = table
    real, done = partitions.tables._fs, []

    class Stopping:
        """A file system that fails after some renames."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, a, b):
            if len(done) == renames:
                raise RuntimeError("stopped")
            done.append(a)
            return self.fs.rename(a, b)

    monkeypatch.setattr(partitions.tables, "_fs", lambda spark, p: (Stopping(real(spark, p)[0]), real(spark, p)[1]))
    with pytest.raises(RuntimeError, match="stopped"):
        delete_insert_keys(spark, spark.createDataFrame(NEW, SCHEMA), path, "k", "d")
    monkeypatch.undo()
    finish_replacement(spark, path)
    assert stored(spark, path) == WANT


def test_a_stop_before_all_partitions_are_written_changes_nothing(spark, table, monkeypatch):
    path, _ = table

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(partitions, "empty_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        delete_insert_keys(spark, spark.createDataFrame(NEW, SCHEMA), path, "k", "d")
    monkeypatch.undo()
    finish_replacement(spark, path)
    assert stored(spark, path) == sorted(OLD, key=repr)


def rows_of(warehouse, hosts=()):
    tables = [("raw", "listings"), ("snapshots", "host_snapshot"), ("snapshots", "property_snapshot"), ("warehouse", "dim_host"),
              ("warehouse", "dim_property"), ("warehouse", "facts_listings"), ("datamart", "dm_listing_neighbourhood")]
    return {name: sorted(repr(r) for r in df.select(*sorted(df.columns)).collect())
            for name, df in ((n, warehouse.read(layer, n)) for layer, n in tables)}


def test_erased_hosts_leave_no_trace(spark, scratch):
    # Listing 1 changes hands: its rows of host 11 stay when host 10 goes.  Host 10 alone has the first date.
    rows = [listing(1, 10, 1, 100.0, area="Beta"), listing(2, 10, 2, 50.0), listing(1, 11, 15, 80.0), listing(1, 11, 15, 80.0),
            listing(3, 12, 16, 70.0), listing(3, 12, 17, 75.0, ingested=dt.datetime(2021, 4, 18))]
    warehouse = ListingsWarehouse(spark, os.path.join(scratch, "wh"))
    warehouse.run(inputs(spark, rows), RUN)
    warehouse.refresh_marts()
    hosts = spark.createDataFrame([(10,), (10,), (99,), (None,)], "host_id long")
    removed = {r.table_name: r.removed_rows for r in warehouse.erase_hosts(hosts).collect()}
    assert removed == {"raw.listings": 2, "snapshots.host_snapshot": 2, "snapshots.property_snapshot": 2, "warehouse.dim_host": 2,
                       "warehouse.dim_property": 2, "warehouse.facts_listings": 2}
    never = ListingsWarehouse(spark, os.path.join(scratch, "never"))
    never.run(inputs(spark, [r for r in rows if r[3] != 10]), RUN)
    assert rows_of(warehouse) == rows_of(never)
    assert {r.removed_rows for r in warehouse.erase_hosts(hosts).collect()} == {0}
    assert rows_of(warehouse) == rows_of(never)
    assert not glob.glob(f"{scratch}/wh/**/_replac*", recursive=True)
    assert spark.read.parquet(f"{scratch}/wh/warehouse/summaries/host_numbers").where("id = 10").isEmpty()
