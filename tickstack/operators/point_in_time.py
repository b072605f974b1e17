"""Answering each forecast request with what was known when it was made.

Deliveries and requests of a symbol are ordered by time within each hour, where
running counts and maxima give what arrived in that hour; totals of whole hours give
what came before.  So a popular symbol's rows are spread over its hours, and a
request meets no list of earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstack.operators.eligibility import EMPTY_SYMBOL, OK, status_from_count
from tickstack.sources.bars import BAR_KEY, with_reason
from tickstack.sources.quotes import parse_payloads

_CLOSE = "struct<trade_date:date,received_at:timestamp,close:double>"


def known_by(events: DataFrame, requests: DataFrame, totals: list[str], latest: list[str]) -> DataFrame:
    """``requests`` (``symbol``, ``at`` and others) with the sums of ``totals`` and the greatest ``latest``
    over the symbol's ``events`` at the same instant or earlier."""
    columns = [*totals, *latest]
    no_request = F.lit(None).cast(requests.schema)
    rows = (events.select("symbol", "at", *columns, no_request.alias("request"))
            .union(requests.select("symbol", "at", *(F.lit(None) for _ in columns), F.struct("*")))
            .withColumn("hour", F.date_trunc("hour", "at")))
    combined = {c: F.sum for c in totals} | {c: F.max for c in latest}

    hours = rows.groupBy("symbol", "hour").agg(*(f(c).alias(c) for c, f in combined.items()))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("symbol", "hour", *(f(c).over(earlier).alias(f"_{c}") for c, f in combined.items()))

    # At the same instant deliveries come first.
    so_far = (Window.partitionBy("symbol", "hour").orderBy("at", F.col("request").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    within = rows.select("symbol", "hour", "request", *(f(c).over(so_far).alias(c) for c, f in combined.items()))
    both = within.filter(F.col("request").isNotNull()).join(before, ["symbol", "hour"])
    return both.select(
        "request.*", *((F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in totals),
        *(F.greatest(c, f"_{c}").alias(c) for c in latest))


def _leaves_period(trade_date: Column, months: int) -> Column:
    """The first date whose trailing period no longer holds ``trade_date``."""
    after = F.date_add(trade_date, 1)
    day = F.add_months(after, months)
    return F.when(F.add_months(day, -months) < after, F.date_add(day, 1)).otherwise(day)


def bar_events(raw: DataFrame, months: int = 60) -> DataFrame:
    """What valid deliveries change and when: the bars known up to the day (``n_all``), those in the
    trailing period (``n_period``) and the latest bar's close."""
    valid = with_reason(raw).filter(F.col("reason").isNull())
    # A bar counts from its own day on, even if it was delivered before.
    first = valid.groupBy(*BAR_KEY).agg(F.min("received_at").alias("received_at"))
    none = F.lit(None).cast(_CLOSE)

    def at(day: Column) -> Column:
        return F.greatest("received_at", F.timestamp_seconds(F.unix_date(day) * 86_400))

    day = F.col("trade_date")
    return (first.select("symbol", at(day).alias("at"), F.lit(1).alias("n_all"), F.lit(1).alias("n_period"), none.alias("bar"))
            .union(first.select("symbol", at(_leaves_period(day, months)), F.lit(0), F.lit(-1), none))
            .union(valid.select("symbol", at(day), F.lit(0), F.lit(0), F.struct("trade_date", "received_at", "close"))))


def quote_events(snapshots: DataFrame) -> DataFrame:
    """When each well-formed snapshot arrived, with its capture, name and price."""
    # A filter would move below the parser and parse each payload again.
    quote = F.when(F.col("payload_ok"), F.struct("captured_at", "snapshot_id", "long_name", "current_price"))
    return parse_payloads(snapshots, "received_at").select("symbol", F.col("received_at").alias("at"), quote.alias("quote"))


def request_history(requests: DataFrame, raw_bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every normalized request with the status, name and price it got at ``requested_at``.

    ``requests`` has ``request_id``, ``user_id``, ``requested_at``, ``symbol`` and
    ``accepted``.  Rows delivered after a request never change its answer.
    """
    asked = requests.filter("accepted").select("symbol", F.col("requested_at").alias("at"), "request_id", "user_id")
    symbols = asked.select("symbol").distinct()
    bars = bar_events(raw_bars.join(symbols, "symbol", "left_semi"))
    quotes = quote_events(snapshots.join(symbols, "symbol", "left_semi"))
    events = bars.unionByName(quotes, allowMissingColumns=True)
    known = known_by(events, asked, ["n_all", "n_period"], ["bar", "quote"])

    n = F.when(F.col("n_period") > 0, F.col("n_period")).otherwise(F.col("n_all"))
    ok = F.col("status") == OK
    answered = known.withColumn("n_bars", n).withColumn("status", status_from_count(F.col("n_bars"))).select(
        "request_id", "user_id", F.col("at").alias("requested_at"), "symbol", "status", "n_bars",
        F.when(ok, F.coalesce("quote.long_name", "symbol")).alias("company_name"),
        F.when(ok, F.coalesce("quote.current_price", "bar.close")).alias("current_price"))
    refused = requests.filter("not accepted").select(
        "request_id", "user_id", "requested_at", "symbol", F.lit(EMPTY_SYMBOL), F.lit(None), F.lit(None), F.lit(None))
    return answered.union(refused)
