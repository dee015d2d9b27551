"""Exponential moving averages with window functions only, in linear time.

Spark has no recursive window, and folding the whole history on every row is
quadratic. Every EMA convention used here is the linear filter
``N[i] = b * N[i-1] + u[i]`` with ``b = 1 - alpha`` over the 0-based index
``i`` of the non-null inputs, so it can be written with running sums:

* Rows are cut into blocks of ``B`` values. Inside a block,
  ``local[i] = b**j * sum(u[k] * b**-k)`` for the block's rows up to ``i``,
  where ``j`` is the position inside the block.
* ``N[i] = local[i] + b**(j+1) * carry``, where ``carry`` is ``N`` at the end
  of the previous block. ``B`` is chosen so that ``b**B < 1e-17``; the carry's
  own carry is then below double precision and the previous block's ``local``
  stands in for its ``N``. ``b**-B`` stays far below the double range.

Conventions (``x`` are the non-null inputs, ``alpha = 2 / (span + 1)``):

* ``adjusted``: weight-normalised, ``sum b**k x[t-k] / sum b**k``.
* ``recursive``: ``e[0] = x[0]``, ``e[t] = alpha x[t] + b e[t-1]``.
* ``seeded``: null for the first ``span - 1`` values, the mean of the first
  ``span`` values at index ``span - 1``, then the recursion.

Rows whose input is null get null and do not advance the index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, before_current, running

MODES = ("adjusted", "recursive", "seeded")

# b**B must fall below about 1e-17 (|ln| >= 40) and b**-B must stay far from
# overflow (|ln| <= 600).
_MIN_DECAY = 40.0
_MAX_DECAY = 600.0


@dataclass(frozen=True)
class EmaSpec:
    """One EMA column.

    ``index_source`` names a column that is non-null on exactly the rows where
    ``source`` is; specs that share it share one row index and one set of
    block windows (for example MACD lines, which exist wherever the close
    does).
    """

    source: str
    span: int
    mode: str
    output: str
    index_source: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"unknown EMA mode {self.mode!r}")
        if self.span < 1:
            raise ValueError("span must be at least 1")

    @property
    def alpha(self) -> float:
        return 2.0 / (self.span + 1.0)

    @property
    def decay(self) -> float:
        return 1.0 - self.alpha


def _block_bounds(decay: float) -> tuple[float, float]:
    rate = -math.log(decay)
    return _MIN_DECAY / rate, _MAX_DECAY / rate


def _group_by_block(specs: list[EmaSpec]) -> list[tuple[int, list[EmaSpec]]]:
    """Group specs that can share one block size, so they share one window."""
    groups: list[tuple[float, float, list[EmaSpec]]] = []
    for s in sorted(specs, key=lambda s: s.span):
        lo, hi = _block_bounds(s.decay)
        for i, (glo, ghi, members) in enumerate(groups):
            nlo, nhi = max(glo, lo), min(ghi, hi)
            if 2 ** math.ceil(math.log2(nlo)) <= nhi:
                groups[i] = (nlo, nhi, members + [s])
                break
        else:
            groups.append((lo, hi, [s]))
    return [(int(2 ** math.ceil(math.log2(lo))), members) for lo, _, members in groups]


def with_ema(df: DataFrame, specs: list[EmaSpec]) -> DataFrame:
    """Add one column per spec to a frame keyed by ``series_id`` and ``ts``."""
    identity = [s for s in specs if s.span == 1]
    specs = [s for s in specs if s.span > 1]
    for s in identity:
        df = df.withColumn(s.output, F.col(s.source).cast("double"))
    by_index: dict[str, list[EmaSpec]] = {}
    for s in specs:
        by_index.setdefault(s.index_source or s.source, []).append(s)
    tmp: list[str] = []
    for src_no, (index_source, members) in enumerate(by_index.items()):
        idx = f"__ema_idx_{src_no}"
        df = df.withColumn(idx, F.when(F.col(index_source).isNotNull(), F.count(index_source).over(running()) - 1))
        sums = {f"__ema_csum_{src_no}_{c}": F.sum(c).over(running())
                for c in sorted({m.source for m in members if m.mode == "seeded"})}
        if sums:
            df = df.withColumns(sums)
        tmp += [idx, *sums]
        for grp_no, (block, group) in enumerate(_group_by_block(members)):
            blk = f"__ema_blk_{src_no}_{grp_no}"
            pos = f"__ema_pos_{src_no}_{grp_no}"
            df = df.withColumns(
                {
                    blk: F.floor(F.col(idx) / F.lit(block)),
                    pos: F.pmod(F.col(idx), F.lit(block)),
                }
            )
            tmp += [blk, pos]
            in_block = (
                Window.partitionBy(SERIES, blk)
                .orderBy(TS)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            locals_: dict[str, F.Column] = {}
            for s in group:
                b = F.lit(s.decay)
                x = F.col(s.source)
                i = F.col(idx)
                if s.mode == "adjusted":
                    u = x
                elif s.mode == "recursive":
                    u = F.when(i == 0, x).otherwise(F.lit(s.alpha) * x)
                else:
                    seed = F.col(f"__ema_csum_{src_no}_{s.source}") / F.lit(float(s.span))
                    u = F.when(i == s.span - 1, seed).when(i >= s.span, F.lit(s.alpha) * x)
                weighted = u * F.pow(b, -F.col(pos))
                locals_[f"__ema_local_{s.output}"] = F.pow(b, F.col(pos)) * F.sum(weighted).over(
                    in_block
                )
            df = df.withColumns(locals_)
            tmp += list(locals_)
            finals: dict[str, F.Column] = {}
            for s in group:
                local = F.col(f"__ema_local_{s.output}")
                end_marker = F.when(
                    F.col(s.source).isNotNull() & (F.col(pos) == block - 1), local
                )
                carry = F.last(end_marker, ignorenulls=True).over(before_current())
                n = local + F.pow(F.lit(s.decay), F.col(pos) + 1) * F.coalesce(carry, F.lit(0.0))
                i = F.col(idx)
                if s.mode == "adjusted":
                    # Sum of the weights b**0 .. b**i; exactly 1 on the first value.
                    weights = (F.lit(1.0) - F.pow(F.lit(s.decay), i + 1)) / F.lit(1.0 - s.decay)
                    out = n / weights
                elif s.mode == "recursive":
                    out = n
                else:
                    out = F.when(i >= s.span - 1, n)
                finals[s.output] = F.when(F.col(s.source).isNotNull(), out)
            df = df.withColumns(finals)
    return df.drop(*tmp)
