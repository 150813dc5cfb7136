"""Exact quartile bins over ranks.

The RFM report cuts customers into quartiles with right-closed bins whose
edges are interpolated at the 25th, 50th and 75th percentile positions. On a
rank ``r`` among ``n`` values that is the same as counting how many of the
three edge positions ``k (n - 1) / 4`` lie strictly below ``r - 1``:

    quartile(r, n) = 1 + #{k in 1, 2, 3 : 4 (r - 1) > k (n - 1)}

Only integers are involved, so the result never depends on floating point.
Equal values share a rank and therefore a quartile; a single value is in
quartile 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, int):
        return F.lit(c)
    return F.col(c) if isinstance(c, str) else c


def quartile(rank: Column | str, n: Column | str | int) -> Column:
    """Quartile 1..4 of a 1-based rank among ``n`` values (null rank gives null)."""
    r = _col(rank).cast("bigint")
    total = _col(n).cast("bigint")
    above = [F.when(4 * (r - 1) > k * (total - 1), 1).otherwise(0) for k in (1, 2, 3)]
    return F.when(r.isNotNull(), (1 + above[0] + above[1] + above[2]).cast("int"))
