"""Copies of tables: equal to their source after each update, with untouched ranges left alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from courierlake.sources.lake import Changes, change_copy, read_copy, update_copy
from tests.compare import norm_rows, spark_rows


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture
def table(spark):
    def make(rows):
        return spark.createDataFrame(rows, "id long, a string, b string")

    return make


def test_updates(table, spark, scratch):
    folder = os.path.join(scratch, "copy")
    rows = [(i, "a", None) for i in range(100)] + [(7, "a", None), (None, "n", "n"), (-5, "", "x")]
    states = [rows, rows[:50] + [(7, "a", None)] * 2 + [(i, None, "a") for i in range(50, 60)] + rows[60:], rows[:30], [], rows]
    before = []
    for state in states:
        old, new = Counter(before), Counter(state)
        want = Changes(sum((old & new).values()), sum((old - new).values()), sum((new - old).values()))
        assert update_copy(table(state), folder, "id", key_range=10) == want
        copy = read_copy(spark, folder, table([]).schema)
        assert norm_rows(spark_rows(copy)) == norm_rows(state)
        stored = files(folder)
        assert update_copy(table(state), folder, "id", key_range=10) == Changes(len(state), 0, 0) and files(folder) == stored
        before = state


def test_only_changed_ranges_are_written_and_a_stop_leaves_the_old_copy(table, spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "copy")
    rows = [(i, "a", "b") for i in range(100)]
    update_copy(table(rows), folder, "id", key_range=10)
    stored = files(folder)
    newer = [*rows[:95], *[(i, "changed", "b") for i in range(95, 100)]]

    def stopped(self, n):
        raise KeyboardInterrupt

    # The list of folders is written last.
    with monkeypatch.context() as patch:
        patch.setattr(type(table(rows)), "coalesce", stopped)
        with pytest.raises(KeyboardInterrupt):
            update_copy(table(newer), folder, "id", key_range=10)
    assert norm_rows(spark_rows(read_copy(spark, folder, table([]).schema))) == norm_rows(rows)
    assert update_copy(table(newer), folder, "id", key_range=10) == Changes(95, 5, 5)
    data = {f for f in files(folder) - stored if "/data/" in f}
    assert data and all("range=9" in f for f in data) and stored <= files(folder)
    assert isinstance(read_copy(spark, folder, table([]).schema), DataFrame)


def test_a_change_rewrites_only_the_ranges_of_its_keys(table, spark, scratch):
    folder = os.path.join(scratch, "copy")
    rows = [(i, "a", None) for i in range(100)] + [(None, "n", None)]
    update_copy(table(rows), folder, "id", key_range=10)
    stored, schema = files(folder), table([]).schema

    def change(held):
        assert held.count() == 11
        return held.where("id IS NULL OR id <> 42").unionByName(table([(205, "new", "x")]))

    keys = table([(42, "", ""), (205, "", ""), (None, "", "")]).select("id")
    assert change_copy(spark, folder, schema, "id", keys, change, key_range=10) == 3
    assert norm_rows(spark_rows(read_copy(spark, folder, schema))) == norm_rows([r for r in rows if r[0] != 42] + [(205, "new", "x")])
    assert len({os.path.dirname(f) for f in files(folder) - stored if "/data/" in f}) == 3
    stored = files(folder)
    assert change_copy(spark, folder, schema, "id", keys.limit(0), change, key_range=10) == 0 and files(folder) == stored
