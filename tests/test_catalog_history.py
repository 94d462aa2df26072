"""Catalog snapshots against registrations applied one by one."""

from __future__ import annotations

import datetime as dt

from txnlake.sources import catalog_history as history

CATALOG = "model_name string, version string, model_path string, metadata string, deployed boolean, created_at timestamp, updated_at timestamp"
CHANGES = "change_id long, model_name string, version string, model_path string, metadata string, deployed boolean, changed_at timestamp"


def _at(day):
    return dt.datetime(2024, 3, day)


def test_snapshots_equal_changes_one_by_one(spark, tmp_path):
    path = str(tmp_path / "catalog")
    assert history.last_run(spark, path) is None
    stored = [("a", "v1", "p", None, True, _at(1), _at(1)), ("a", "v2", "q", "{}", False, _at(2), _at(2))]
    runs = [
        [(1, "a", "v1", "p1", "{}", False, _at(9)), (2, "a", "v1", "p2", None, True, _at(9)), (3, "b", "v1", "x", None, False, _at(5))],
        [(4, "b", "v1", "y", "{}", True, _at(12)), (5, "b", "v1", "z", None, True, _at(11)), (6, "A", "v1", "n", None, False, _at(11))],
    ]
    runs += [runs[0], runs[0], []]
    history.store_snapshot(spark.createDataFrame(stored, CATALOG), path, 0)
    plain = {r[:2]: r[2:] for r in stored}
    expected = {0: dict(plain)}
    for k, changes in enumerate(runs, 1):
        assert history.merge_run(spark, spark.createDataFrame(changes, CHANGES), path) == k
        for c in sorted(changes, key=lambda c: (c[6], c[0])):
            created = plain[c[1:3]][3] if c[1:3] in plain else c[6]
            plain[c[1:3]] = (*c[3:6], created, c[6])
        expected[k] = dict(plain)
    got = {}
    for r in history.catalog_history(spark, path).collect():
        got.setdefault(r.run, {})[r.model_name, r.version] = tuple(r)[3:]
    assert got == expected
    assert got[3] == got[4] == got[5] != got[2]
    assert {tuple(r)[:2] for r in history.catalog_as_of(spark, path, 0).collect()} == {("a", "v1"), ("a", "v2")}
