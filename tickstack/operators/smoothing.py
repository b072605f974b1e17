"""Adjusted exponential moving averages with built-in window functions.

The adjusted mean of a series x at row t is

    ema[t] = sum_i b^i x[t-i] / sum_i b^i,   b = 1 - 2 / (span + 1),

over all earlier rows whose x is present; a missing x adds no weight but the
others keep decaying by position.  Spark has no recursive window function and
a plain running sum of x * b^-t overflows after a few thousand rows, so rows are
cut into blocks of B rows.  Within a block a running sum of x * b^-j (j the
position in the block) stays finite; the block before contributes its final
sum times b^(j+1); blocks further back weigh under b^B, below 1e-20, and are
dropped.  B comes from a fixed ladder: the smallest size meeting the span's
truncation bound, checked against overflow of b^-B.  Spans with the same B
share one window pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstack.operators.windows import ROW, SYMBOL, once, up_to

TRUNCATION_DIGITS = 20     # blocks further back weigh under 10^-20
OVERFLOW_DIGITS = 250      # keep b^-B below 10^250 so sums of prices stay finite


def decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def _min_block(span: int) -> int:
    return math.ceil(TRUNCATION_DIGITS * math.log(10) / -math.log(decay(span)))


def _max_block(span: int) -> int:
    return math.floor(OVERFLOW_DIGITS * math.log(10) / -math.log(decay(span))) + 1


BLOCK_BASE = 1152          # block sizes are BLOCK_BASE * 4^k, so a span's block never
                           # depends on which other spans are computed with it


def block_size(span: int) -> int:
    """The ladder size for a span: the base, grown until the span's truncation
    bound is met, or shrunk while ``b^-B`` could overflow."""
    need, limit = _min_block(span), _max_block(span)
    size = BLOCK_BASE
    while size < need:
        size *= 4
    while size > limit and size // 4 >= need:
        size //= 4
    if not need <= size <= limit:
        raise ValueError(f"no block size fits span {span}")
    return size


def block_groups(spans) -> list[tuple[int, list[int]]]:
    """Spans grouped by block size; returns ``[(block, spans)]``."""
    groups: dict[int, list[int]] = {}
    for span in sorted(set(spans)):
        groups.setdefault(block_size(span), []).append(span)
    return sorted(groups.items())


#: What the means of earlier rows leave behind: extremes of the values, and for each span
#: its sums and last mean.
EMA_STATE = "struct<least:double,most:double,nums:array<double>,dens:array<double>,means:array<double>>"


def with_adjusted_ema(df: DataFrame, value: str, spans, name, state: str | None = None) -> DataFrame:
    """Append ``name(span)`` = adjusted EMA of column ``value`` for each span.

    ``df`` needs ``symbol`` and ``_rn``, the 1-based row number in date order.
    Rows before the first present value get NULL; a missing value repeats the mean
    before it, however long the gap.  While all values so far are equal, the mean
    is that value exactly, without rounding.

    ``state`` names a column with what the symbol's rows before ``df`` left behind
    (an ``EMA_STATE``, NULL if there are none), the same on all of its rows; each
    row gets the state after it instead.
    """
    names = {span: name(span) for span in sorted(set(spans))}
    passes = once(("ema", value, tuple(names.items()), state), lambda: _ema_passes(value, names, state))
    for columns in passes:
        df = df.withColumns(columns)
    return df.drop(*(c for columns in passes[:-1] for c in columns))


def _ema_passes(value: str, names: dict[int, str], state: str | None) -> list[dict[str, Column]]:
    """The columns that each pass of ``with_adjusted_ema`` appends, the last of them to stay."""
    groups = block_groups(names)
    places = {span: i for i, span in enumerate(names)}
    present = F.col(value).isNotNull()
    positions, sums = {}, {}
    for g, (block, _group) in enumerate(groups):
        positions[f"_blk{g}"] = F.floor((F.col(ROW) - 1) / block)
        positions[f"_pos{g}"] = ((F.col(ROW) - 1) % block).cast("double")
    for g, (_block, group) in enumerate(groups):
        pos = F.col(f"_pos{g}")
        in_block = (Window.partitionBy(SYMBOL, f"_blk{g}").orderBy(ROW)
                    .rowsBetween(Window.unboundedPreceding, 0))
        for span in group:
            b = decay(span)
            scale = F.pow(F.lit(b), -pos)
            back = F.pow(F.lit(b), pos)
            sums[f"_n{span}"] = back * F.sum(F.when(present, F.col(value) * scale)
                                             .otherwise(F.lit(0.0))).over(in_block)
            sums[f"_d{span}"] = back * F.sum(F.when(present, scale)
                                             .otherwise(F.lit(0.0))).over(in_block)
    carries = {"_least": F.min(value).over(up_to(0)), "_most": F.max(value).over(up_to(0))}
    for g, (block, group) in enumerate(groups):
        last_in_block = F.col(f"_pos{g}") == block - 1
        for span in group:
            for part in ("n", "d"):
                carries[f"_c{part}{span}"] = F.last(
                    F.when(last_in_block, F.col(f"_{part}{span}")), ignorenulls=True).over(up_to(1))
    least, most = F.col("_least"), F.col("_most")
    if state:
        least, most = F.least(least, F.col(state)["least"]), F.greatest(most, F.col(state)["most"])
    out, after = {}, {}
    for g, (_block, group) in enumerate(groups):
        for span in group:
            step = F.pow(F.lit(decay(span)), F.col(f"_pos{g}") + 1)
            num = F.col(f"_n{span}") + step * F.coalesce(F.col(f"_cn{span}"), F.lit(0.0))
            den = F.col(f"_d{span}") + step * F.coalesce(F.col(f"_cd{span}"), F.lit(0.0))
            if state:
                before = F.col(state)
                since = F.pow(F.lit(decay(span)), F.col(ROW))
                num += since * F.coalesce(before["nums"][places[span]], F.lit(0.0))
                den += since * F.coalesce(before["dens"][places[span]], F.lit(0.0))
            mean = F.last(F.when(present, F.try_divide(num, den)), ignorenulls=True).over(up_to(0))
            if state:
                mean = F.coalesce(mean, before["means"][places[span]])
                after[span] = num, den, mean
            out[names[span]] = F.when(least == most, least).otherwise(mean)
    if state:
        kept = [F.array(*(after[span][part] for span in names)) for part in range(3)]
        out[state] = F.struct(least, most, *kept).cast(EMA_STATE)
    return [positions, sums, carries, out]

