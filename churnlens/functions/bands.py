"""Right-closed binning into text labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import _col


def right_closed_band(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    missing_label: str = "nan",
) -> Column:
    """Label ``c`` with the band ``(edges[i], edges[i+1]]``; the last band is open above.

    ``edges`` has one entry per label: each is the exclusive lower edge of its
    band. Values at or below the first edge, and nulls, get ``missing_label``.
    ``Bucketizer`` and ``width_bucket`` are left-closed, hence a ``when`` chain.
    """
    if len(edges) != len(labels):
        raise ValueError("edges and labels must have the same length")
    c = _col(c)
    expr = None
    uppers = list(edges[1:]) + [None]
    for lower, upper, label in zip(edges, uppers, labels):
        cond = c > F.lit(lower)
        if upper is not None:
            cond = cond & (c <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(missing_label))
