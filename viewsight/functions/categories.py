"""Category expressions: app -> category, taste text and favourite labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewsight.spec import DEFAULT_USAGE, UsageSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_of(app: Column | str, spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Exact, case-sensitive app-name lookup; unknown apps get the unmapped label.

    Written as a CASE chain over the (small, fixed) app map so it compiles into
    the scan's codegen stage instead of needing a join.
    """
    app = _col(app)
    expr = None
    for category in spec.categories:
        apps = spec.apps_of(category)
        if not apps:
            continue
        cond = app.isin(*apps)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(spec.unmapped_label))


def taste(columns: dict[str, Column], spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Labels of the categories with a non-NULL total joined by '-', in spec order.

    A total of zero counts as used; no used category gives the empty text.
    """
    parts = [F.when(columns[c].isNotNull(), F.lit(c)) for c in spec.categories]
    return F.concat_ws("-", *parts)


def favourite_labels(columns: dict[str, Column], spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Array of every label whose total equals the largest non-NULL total.

    Ties keep all tied labels (in spec order); when all totals are NULL, every
    label is returned.
    """
    top = F.greatest(*[columns[c] for c in spec.categories])
    tied = F.array_compact(F.array(*[F.when(columns[c] == top, F.lit(c)) for c in spec.categories]))
    return F.when(top.isNull(), F.array(*[F.lit(c) for c in spec.categories])).otherwise(tied)


def labels_text(flags: dict[str, Column], spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Join with '-' the labels whose Boolean flag is true, in spec order."""
    return F.concat_ws("-", *[F.when(flags[c], F.lit(c)) for c in spec.categories])


def row_seconds(columns: list[Column]) -> Column:
    """Sum of the non-NULL values of one row; NULL when all are NULL."""
    present = None
    total = None
    for c in columns:
        present = c.isNotNull() if present is None else (present | c.isNotNull())
        term = F.coalesce(c, F.lit(0).cast("bigint"))
        total = term if total is None else total + term
    return F.when(present, total)
