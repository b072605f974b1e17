"""Trading days inferred from the bars themselves, and the runs of them that a symbol lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bar_dates(clean: DataFrame) -> DataFrame:
    """Every date with a bar: whether it is a trading day (``trading``) and how many such days lie ``before`` it.

    On a trading day at least half of the symbols whose bars span it have one.
    There are as many rows as dates, so they are numbered in one place.
    """
    spans = clean.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    ends = (spans.select(F.col("first").alias("trade_date"), F.lit(1).alias("begun"), F.lit(0).alias("ended"))
            .union(spans.select("last", F.lit(0), F.lit(1))))
    dates = (clean.groupBy("trade_date").agg(F.count("*").alias("present"))
             .join(ends.groupBy("trade_date").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")), "trade_date", "left"))
    in_order = Window.orderBy("trade_date")
    so_far, earlier = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    spanning = F.sum(F.coalesce("begun", F.lit(0))).over(so_far) - F.coalesce(F.sum(F.coalesce("ended", F.lit(0))).over(earlier), F.lit(0))
    return (dates.withColumn("trading", 2 * F.col("present") >= spanning)
            .select("trade_date", "trading", F.coalesce(F.sum(F.col("trading").cast("int")).over(earlier), F.lit(0)).alias("before")))


def missing_runs(clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Each symbol's unbroken runs of trading days without a bar, between its first and last bar.

    ``n_quarantined`` of a run's ``n_days`` days have a row in ``rejected``: they were
    delivered, but not valid.  Other dates neither count nor break a run.
    """
    dates = bar_dates(clean)
    bars = clean.select("symbol", "trade_date").join(dates, "trade_date")
    # A bar on a trading day is that day's number; the ends of the span stand just outside it.
    places = (bars.filter("trading").select("symbol", (F.col("before") + 1).alias("place"))
              .union(bars.groupBy("symbol").agg(F.min("before")))
              .union(bars.groupBy("symbol").agg(F.max(F.col("before") + F.col("trading").cast("int")) + 1)))
    previous = F.lag("place").over(Window.partitionBy("symbol").orderBy("place"))
    missing = (places.withColumn("run", previous).filter(F.col("place") > F.col("run") + 1)
               .select("symbol", "run", F.explode(F.sequence(F.col("run") + 1, F.col("place") - 1)).alias("day")))
    days = dates.filter("trading").select((F.col("before") + 1).alias("day"), "trade_date")
    delivered = rejected.select("symbol", "trade_date", F.lit(1).alias("rejected")).distinct()
    return (missing.join(days, "day").join(delivered, ["symbol", "trade_date"], "left").groupBy("symbol", "run")
            .agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"),
                 F.count("*").alias("n_days"), F.count("rejected").alias("n_quarantined"))
            .drop("run"))
