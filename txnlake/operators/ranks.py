"""Running totals over a whole table without putting it into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.workspace import pin


def totals_before(rows: DataFrame, group: str, order: Sequence[str], amount: str, name: str = "before") -> DataFrame:
    """Adds the sum of the whole-numbered ``amount`` over the earlier rows of the ``group``, 0 for the first.

    ``order`` must make the order total within a group.  The rows are cut into ranges of the
    order and stored.  Each range adds up its own rows; the totals of earlier ranges, one row
    each, are added afterwards.
    """
    earlier = lambda window, c: F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = pin(rows.repartitionByRange(group, *order).withColumn("_block", F.spark_partition_id()))
    totals = blocks.groupBy(group, "_block").agg(F.sum(amount).alias("_total"))
    carried = totals.select(group, "_block", earlier(Window.partitionBy(group).orderBy("_block"), "_total").alias("_carried"))
    own = blocks.withColumn("_own", earlier(Window.partitionBy(group, "_block").orderBy(*order), amount))
    return own.join(carried, [group, "_block"]).select(*rows.columns, (F.col("_own") + F.col("_carried")).alias(name))
