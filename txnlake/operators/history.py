"""Per-account and table-wide history features over row-count frames.

For every row, using only earlier rows in (order keys) order:

* ``rolling_amount_mean`` – mean of the non-NULL amounts among the previous
  ``window`` rows (NULL when there are none);
* ``rolling_tx_count`` – how many of those rows have a non-NULL amount;
* ``historical_fraud_rate`` – mean label of all earlier rows, NULL labels
  skipped (NULL when there are none).

A plain ``Window.partitionBy(account)`` puts each account in one task, and a
table-wide window puts the whole table in one task.  One account may hold a
third of all rows, so both are decomposed into bounded blocks instead:

1. ``repartitionByRange`` on (account, order keys) cuts the rows into
   contiguous blocks of about equal size; the block number is pinned with a
   reliable ``checkpoint`` so that every later step sees the same blocks even
   if executors are lost.
2. A window per (account, block) gives in-block row numbers, in-block rolling
   sums and in-block running label sums.  Every window partition is bounded
   by the block size.
3. A small summary table, one row per (account, block), carries the block's
   row and label totals and its last ``window`` amounts.  A window over the
   summary per account gives the totals of all earlier blocks and the last
   ``window`` amounts before each block (the carry).
4. Joining the summary back on (account, block), the first rows of a block
   complete their rolling frame from the carry and add the earlier blocks'
   label totals.

The result equals the plain window exactly and does not depend on how the
rows are partitioned.

The summary of earlier blocks may also come from an earlier run: :func:`advance_history`
takes one stored row per account and returns the new ones, so that old rows need not be
read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.schema import HISTORY_WINDOW
from txnlake.workspace import pin

HISTORY_COLUMNS = ["rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate"]


def _block_count(df: DataFrame) -> int:
    sc = df.sparkSession.sparkContext
    return max(int(sc.defaultParallelism), int(df.rdd.getNumPartitions()), 1)


def history_features(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: str | None = "user_id",
    amount_col: str = "amount",
    label_col: str = "is_fraud",
    window: int = HISTORY_WINDOW,
    blocks: int | None = None,
) -> DataFrame:
    """Add the three history features to ``df``.

    ``partition_by`` names the account column; ``None`` gives the table-wide
    form.  Rows whose account is NULL get a NULL mean and rate and a count of
    0.  ``order_by`` must make the order total (end it with a unique column).
    ``blocks`` overrides the number of range blocks (at least the cluster's
    default parallelism and the input's partition count by default).

    Pass only the columns the caller needs: the rows are checkpointed once.
    """
    rows, summary = _blocks(df, order_by, partition_by, amount_col, label_col, window, blocks)
    return _complete(rows, summary, partition_by, window).select(*df.columns, *HISTORY_COLUMNS)


def advance_history(
    df: DataFrame,
    order_by: Sequence[str],
    stored: DataFrame | None = None,
    partition_by: str = "user_id",
    window: int = HISTORY_WINDOW,
    blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The history features of new rows that follow ``stored`` history, and the history to store next.

    Stored history has one row per account: the account, its last ``amounts``, ``label_sum``,
    ``label_count`` and ``newest``, the largest ``created_at``.  The new history lists the
    accounts of ``df`` only.  Rows also get ``newest_before``, the largest ``created_at`` of
    the account's earlier rows.
    """
    rows, summary = _blocks(df, order_by, partition_by, "amount", "is_fraud", window, blocks, "created_at")
    summary = pin(summary)
    touched = summary.where("_pk is not null").select("_pk").distinct()
    if stored is not None:
        tail = F.transform("amounts", lambda a, i: F.struct(i.alias("rn"), a.alias("a")))
        before = stored.select(F.col(partition_by).alias("_pk"), F.lit(-1).alias("_blk"), F.col("label_sum").alias("_lsum"), F.col("label_count").alias("_lcnt"), tail.alias("_tail"), F.col("newest").alias("_newest"))
        summary = summary.unionByName(before.join(touched, "_pk", "left_semi"))
    features = _complete(rows, summary, partition_by, window).select(*df.columns, *HISTORY_COLUMNS, F.greatest("_in_newest", "_pre_newest").alias("newest_before"))
    amounts = F.transform(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "_tail"))), lambda x: x["_tail"])), lambda x: x["a"])
    last = F.slice(amounts, F.greatest(F.size(amounts) - window + 1, F.lit(1)), F.lit(window))
    history = summary.where("_pk is not null").groupBy(F.col("_pk").alias(partition_by)).agg(
        last.alias("amounts"), F.sum("_lsum").cast("bigint").alias("label_sum"), F.sum("_lcnt").alias("label_count"), F.max("_newest").alias("newest")
    )
    return features, history


def _blocks(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: str | None,
    amount_col: str,
    label_col: str,
    window: int,
    blocks: int | None,
    newest_of: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows with what their own block says about earlier ones, and the summary of each account's blocks."""
    n = int(window)
    order = list(order_by)
    pk = F.col(partition_by) if partition_by else F.lit(0).cast("long")
    base = df.withColumn("_pk", pk)
    nblocks = int(blocks) if blocks else _block_count(base)

    ranged = pin(
        base.repartitionByRange(nblocks, F.col("_pk").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_blk", F.spark_partition_id())
    )

    w = Window.partitionBy("_pk", "_blk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole = Window.partitionBy("_pk", "_blk")
    amount = F.col(amount_col).cast("double")
    label = F.col(label_col)
    rows = ranged.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_bn"),
        F.sum(amount).over(w.rowsBetween(-n, -1)).alias("_in_sum"),
        F.count(amount).over(w.rowsBetween(-n, -1)).alias("_in_cnt"),
        F.sum(label).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_lsum"),
        F.count(label).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_lcnt"),
        *([F.max(newest_of).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_newest")] if newest_of else []),
    )

    tail = F.when(F.col("_rn") > F.col("_bn") - n, F.struct(F.col("_rn").alias("rn"), amount.alias("a")))
    summary = rows.groupBy("_pk", "_blk").agg(
        F.coalesce(F.sum(label), F.lit(0)).alias("_lsum"),
        F.count(label).alias("_lcnt"),
        F.array_sort(F.collect_list(tail)).alias("_tail"),
        *([F.max(newest_of).alias("_newest")] if newest_of else []),
    )
    return rows, summary


def _complete(rows: DataFrame, summary: DataFrame, partition_by: str | None, window: int) -> DataFrame:
    """The rows with their history features: what their block says plus what earlier blocks carry over."""
    n = int(window)
    wb = Window.partitionBy("_pk").orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(
        "_pk",
        "_blk",
        F.coalesce(F.sum("_lsum").over(before), F.lit(0)).alias("_pre_lsum"),
        F.coalesce(F.sum("_lcnt").over(before), F.lit(0)).alias("_pre_lcnt"),
        F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-n, -1))).alias("_carry"),
        *([F.max("_newest").over(before).alias("_pre_newest")] if "_newest" in summary.columns else []),
    )

    joined = rows.join(prior, ["_pk", "_blk"], "left")
    carry = F.coalesce(F.col("_carry"), F.array().cast("array<struct<rn:int,a:double>>"))
    need = F.greatest(F.lit(n) - F.col("_rn") + F.lit(1), F.lit(0))
    take = F.least(need, F.size(carry))
    part = F.when(take > 0, F.slice(carry, F.size(carry) - take + F.lit(1), take)).otherwise(
        F.array().cast("array<struct<rn:int,a:double>>")
    )
    roll_sum = F.coalesce(F.col("_in_sum"), F.lit(0.0)) + F.aggregate(
        part, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["a"], F.lit(0.0))
    )
    roll_cnt = F.col("_in_cnt") + F.size(F.filter(part, lambda x: x["a"].isNotNull()))
    lsum = F.col("_pre_lsum") + F.coalesce(F.col("_in_lsum"), F.lit(0))
    lcnt = F.col("_pre_lcnt") + F.col("_in_lcnt")
    has_account = F.lit(True) if partition_by is None else F.col(partition_by).isNotNull()

    return joined.withColumns(
        {
            "rolling_amount_mean": F.when(has_account & (roll_cnt > 0), roll_sum / roll_cnt),
            "rolling_tx_count": F.when(has_account, roll_cnt).otherwise(F.lit(0)).cast("int"),
            "historical_fraud_rate": F.when(has_account & (lcnt > 0), lsum / lcnt),
        }
    )
