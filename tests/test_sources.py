"""Files with different headers, strict messages, exact amounts and quantiles of any size.

All records are made up for these tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlake.operators.quantiles import exact_quantiles
from txnlake.operators.scoring import select_score
from txnlake.operators.validate import with_message_numbers
from txnlake.plans.ingestion import stored_values
from txnlake.schema import WIRE_PAYLOAD
from txnlake.sources.files import MissingColumnsError, read_transaction_files
from txnlake.sources.topic import decode_messages


def _write(folder, name, columns, rows=2):
    lines = [",".join(columns)] + [",".join(f"{c}-{k}" for c in columns) for k in range(rows)]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    _write(tmp_path, "a.csv", WIRE_PAYLOAD)
    _write(tmp_path, "b.csv", [*reversed(WIRE_PAYLOAD), "memo"])
    got = read_transaction_files(spark, str(tmp_path)).collect()
    assert len(got) == 4
    assert all(r[c] == f"{c}-{r['Time'][-1]}" for r in got for c in WIRE_PAYLOAD)
    assert sorted((r.source_file, r.memo is None) for r in got) == [("a.csv", True)] * 2 + [("b.csv", False)] * 2
    _write(tmp_path, "c.csv", [c for c in WIRE_PAYLOAD if c != "V7"])
    with pytest.raises(MissingColumnsError):
        read_transaction_files(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("payload", "malformed"),
    [('{"a": 1}', False), (' {"a": NaN} \n', False), ("{}", False), ("{'a': 1}", True), ('{"a": 1} {"b": 2}', True), ('{"a": 1},{"b": 2}', True), ('{"a": 1}x}', True), ('{"a": 1}],[{"b": 2}', True), ('[{"a": 1}]', True), ('{"a": ', True), ("", True), (None, True)],
)
def test_only_single_objects_are_messages(spark, payload, malformed):
    row = decode_messages(spark.createDataFrame([(payload,)], "payload string")).first()
    assert row.malformed == malformed
    assert (row.fields is None) == malformed


def test_amounts_are_rounded_once(spark):
    texts = {"12.00499999999999": "12.00", "12.005": "12.01", "0.125": "0.13", "7": "7.00"}
    messages = spark.createDataFrame([(f'{{"Amount": "{t}"}}', t) for t in texts], "payload string, text string")
    got = with_message_numbers(decode_messages(messages)).select("text", stored_values()["amount"].alias("amount")).collect()
    assert {r.text: str(r.amount) for r in got} == texts


@pytest.mark.parametrize("n", [1, 2, 10, 1000, 100_000])
def test_quantiles_of_any_size(spark, n):
    rng = np.random.default_rng(n)
    values = {"plain": rng.normal(size=n), "ties": np.floor(rng.exponential(3, n))}
    long = spark.createDataFrame([(f, float(v)) for f, x in values.items() for v in x], "feature string, value double")
    got = exact_quantiles(long)
    for f, x in values.items():
        assert got[f][0] == n
        assert np.allclose(got[f][1], np.quantile(x, np.arange(11) / 10))


def test_score_of_each_kind_of_model(spark):
    one = spark.range(1)
    row = lambda **columns: one.select(*[F.array(*map(F.lit, v)).alias(k) if isinstance(v, list) else F.lit(v).alias(k) for k, v in columns.items()])
    for df, expected in (
        (row(probability=[0.2, 0.8], rawPrediction=[3.15, -3.15], prediction=1.0), 0.8),
        (row(probability=[0.7], prediction=1.0), 0.7),
        (row(rawPrediction=[3.15, -3.15], prediction=0.0), -3.15),
        (row(prediction=1.0), 1.0),
    ):
        assert df.select(select_score(df)).first()[0] == expected
