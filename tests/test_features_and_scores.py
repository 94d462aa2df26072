"""Feature and scoring jobs against DuckDB, leaving out the run-time stamps."""

from __future__ import annotations

from tests.conftest import duck
from tests.helpers import assert_same, rows_of_duck, rows_of_spark
from txnlake.plans import jobs

_V = [f"v{i}" for i in range(1, 29)]

ENGINEERED_SQL = f"""
select id, user_id, created_at, amount, is_fraud,
       hour(created_at)::smallint, (isodow(created_at) - 1)::smallint, isodow(created_at) >= 6,
       case when amount > -1 then ln(1 + amount) end,
       case when amount is null then 'Unknown' when amount < 10 then 'Low' when amount < 100 then 'Medium' else 'High' end,
       rolling_amount_mean, rolling_tx_count, historical_fraud_rate
from ({jobs.ENGINEER_HISTORY_SQL})
"""


def test_engineer_features(spark, sf001):
    got = jobs.engineer_features(spark, sf001).drop("processing_ts")
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf001), ENGINEERED_SQL))


def _weights_sql(version: str) -> str:
    terms = ["amount", *_V]
    coef = ", ".join(f"coalesce(max(weight) filter (where term = '{t}'), 0) as w_{t}" for t in terms)
    return f"select coalesce(max(weight) filter (where term = 'intercept'), 0) as w0, {coef} from model_weights where model_name = 'fraud_logit' and version = '{version}'"


def test_batch_score(spark, sf001):
    con = duck(sf001)
    version = con.execute("select max(version) from model_catalog where model_name = 'fraud_logit'").fetchone()[0]
    terms = ["amount", *_V]
    margin = "w0 + " + " + ".join(f"w_{t} * {t}" for t in terms)
    valid = " and ".join(f"(w_{t} = 0 or ({t} is not null and isfinite({t})))" for t in terms)
    sql = f"""
    select id, prediction, score, model_name, model_version from (
      select id, case when m is not null then (m > 0)::smallint end as prediction,
             case when m is not null then 1 / (1 + exp(-m)) end as score,
             'fraud_logit' as model_name, '{version}' as model_version
      from (select p.id, case when {valid} then {margin} end as m
            from ({jobs.PROCESSED_ROWS_SQL}) p, ({_weights_sql(version)}) w)
    )"""
    got = jobs.batch_score(spark, sf001).select("id", "prediction", "score", "model_name", "model_version")
    assert_same(rows_of_spark(got), rows_of_duck(con, sql))
    probs = jobs.batch_score(spark, sf001).filter("score is not null").select("probability", "score").collect()
    assert all(abs(p.probability[1] - p.score) < 1e-12 and abs(sum(p.probability) - 1) < 1e-12 for p in probs)


def test_full_etl(spark, sf001):
    filled = ", ".join(f"coalesce({c}, 0.0) as {c}" for c in ["time", *_V, "amount"])
    payload = ", ".join(["time", *_V, "amount", "is_fraud"])
    sql = f"""
    with once as ({jobs.DEDUP_BY_KEY_SQL}),
    f as (select seq, user_id, created_at, {filled}, is_fraud from once where is_fraud in (0, 1)),
    h as (
      select seq, {payload},
        case when user_id is not null then avg(amount) over (w rows between 5 preceding and 1 preceding) end as m,
        case when user_id is not null then count(amount) over (w rows between 5 preceding and 1 preceding) else 0 end::int as c,
        case when user_id is not null then avg(is_fraud) over (w rows between unbounded preceding and 1 preceding) end as r
      from f window w as (partition by user_id order by created_at, seq)
    )
    select seq, time, amount, m, c, r, is_fraud from (
      select *, row_number() over (partition by {payload} order by seq) as rn from h
    ) where rn = 1
    """
    got = jobs.full_etl(spark, sf001).select(
        "id", "time", "amount", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate", "is_fraud"
    )
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf001), sql))
