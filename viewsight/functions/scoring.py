"""Score bands and segments of the RFM model as CASE expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewsight.spec import DEFAULT_RFM, Band, RfmSpec


def band_score(value: Column, bands: tuple[Band, ...]) -> Column:
    """Score of the first band whose closed range holds the value; NULL when none does."""
    expr = None
    for b in bands:
        cond = F.lit(True)
        if b.low is not None:
            cond = cond & (value >= F.lit(b.low))
        if b.high is not None:
            cond = cond & (value <= F.lit(b.high))
        expr = F.when(cond, F.lit(b.score)) if expr is None else expr.when(cond, F.lit(b.score))
    return expr


def monetary_score(monetary: Column, period_days: Column, spec: RfmSpec = DEFAULT_RFM) -> Column:
    """Score of a seconds total against the period's length in seconds.

    A NULL total falls through to the default score.
    """
    # Decimal arithmetic keeps thresholds such as 0.6 x 31 x 86,400 exact.
    period_seconds = period_days.cast("decimal(12,0)") * F.lit(86_400).cast("decimal(12,0)")
    expr = None
    for score, share in spec.monetary_shares:
        threshold = period_seconds * F.lit(Decimal(str(share)))
        cond = monetary.cast("decimal(38,0)") >= threshold
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(spec.monetary_default))


def segment(score_sum: Column, spec: RfmSpec = DEFAULT_RFM) -> Column:
    """Segment label of the integer sum R + F + M."""
    expr = None
    for label, minimum in spec.segments[:-1]:
        cond = score_sum >= F.lit(minimum)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(spec.segments[-1][0]))


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    """'R,F,M' text, such as '3,1,2'."""
    return F.concat_ws(",", r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_score_text(r: Column, f: Column, m: Column) -> Column:
    """Mean of the three scores as text with two decimals, such as '1.67'."""
    return F.format_number((r + f + m).cast("double") / F.lit(3.0), 2)
