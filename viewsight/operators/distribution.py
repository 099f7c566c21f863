"""Distribution statistics: approximate and exact quartiles, box-plot summaries.

Exact order statistics are computed without gathering a group's values into
one task. A mergeable quantile sketch per group gives, for each wanted rank,
a value range (a bracket) guaranteed to contain that rank's value. Each
following pass counts, per group, the values below and inside every bracket;
a bracket holding more than a fixed number of rows is narrowed by a sketch
over just its rows. Once every bracket is small, its distinct values are
counted and walked to the exact value. Only the per-group bracket tables are
joined back; they are broadcast when their (known) row count is within a
bound, as with few groups such as month x category.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.operators.profile import profile_values_long
from viewsight.session import materialize
from viewsight.spec import DEFAULT_USAGE, UsageSpec

# Grid of sketch quantiles used to bracket a rank, and the sketch accuracy
# (relative rank error 1/accuracy). A bracket holds about 2/GRID of the rows
# it narrows.
GRID = 200
SKETCH_ACCURACY = 2_000
# Largest number of rows a bracket may hold before its distinct values are
# gathered; wider brackets are narrowed by another sketch pass.
MAX_BRACKET_ROWS = 100_000
MAX_PASSES = 8
# Bracket tables (one row per group) up to this many rows are broadcast;
# larger ones take an ordinary shuffle join.
MAX_BROADCAST_GROUPS = 100_000


def _grid_bracket(grid: Column, frac: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Value range around quantile `frac` from a grid of sketch quantiles (clamped to [low, high])."""
    eps = 1.0 / SKETCH_ACCURACY
    lo_ix = F.floor((frac - 2 * eps) * GRID).cast("int")
    hi_ix = F.ceil((frac + 2 * eps) * GRID).cast("int")
    lo = F.when(lo_ix <= 0, low).otherwise(F.element_at(grid, lo_ix + 1).cast("double"))
    hi = F.when(hi_ix >= GRID, high).otherwise(F.element_at(grid, hi_ix + 1).cast("double"))
    return lo, hi


def exact_ranked_values(
    df: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Callable[[Column], Column]],
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> DataFrame:
    """Exact values at given 0-based ranks of `value` (ascending) within each group.

    `ranks` maps an output name to a function of the group size `n` giving the
    rank. Returns one row per group with `n` and one column per name. NULL
    values are ignored. Each group may be arbitrarily large; the bracket table
    (one row per group) is written to the shared folder between passes and
    broadcast while it is small. The input is scanned once per pass, so pass
    a materialised DataFrame.
    """
    global_group = not keys
    if global_group:
        # One group: key every row by a constant so the bracket table (one
        # row) joins by equality instead of a cross product.
        df = df.withColumn("_g", F.lit(0))
        keys = ["_g"]
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    grid = [j / GRID for j in range(GRID + 1)]
    names = list(ranks)
    v = F.col("_v")

    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", grid, SKETCH_ACCURACY).alias("_grid"),
    )
    cols = [*keys, "n"]
    for name in names:
        r = ranks[name](F.col("n")).cast("bigint")
        lo, hi = _grid_bracket(F.col("_grid"), (r + 1).cast("double") / F.col("n"), F.col("_min"), F.col("_max"))
        cols += [r.alias(f"_r_{name}"), lo.alias(f"_lo_{name}"), hi.alias(f"_hi_{name}")]
    brackets = stats.select(*cols)

    previous_widest = None
    for _ in range(MAX_PASSES):
        # One row per group: written to the shared folder to cut its
        # lineage, and broadcast only when its row count is within the bound.
        brackets = materialize(brackets, "rank-brackets")
        side = F.broadcast(brackets) if brackets.count() <= MAX_BROADCAST_GROUPS else brackets
        joined = data.join(side, keys, "inner")
        counts = joined.groupBy(*keys).agg(
            *[F.count_if(v < F.col(f"_lo_{n}")).alias(f"_below_{n}") for n in names],
            *[F.count_if(v.between(F.col(f"_lo_{n}"), F.col(f"_hi_{n}"))).alias(f"_in_{n}") for n in names],
        )
        counts = materialize(counts, "rank-counts")
        # A bracket of one distinct value is gathered as a single count
        # however many rows it holds, so only ranges need narrowing.
        spans = [
            F.when(F.col(f"_lo_{n}") < F.col(f"_hi_{n}"), F.col(f"_in_{n}")).otherwise(F.lit(0)) for n in names
        ]
        widest = (
            counts.join(side, keys)
            .select(F.greatest(*spans, F.lit(0)).alias("w"))
            .agg(F.max("w"))
            .first()[0]
        )
        if widest is None or widest <= max_bracket_rows:
            break
        if previous_widest is not None and widest >= previous_widest:
            # No progress (a few heavily repeated values): gather as it is.
            break
        previous_widest = widest
        # Narrow every bracket with a sketch over the rows inside it.
        inside = joined.select(
            *keys,
            "_v",
            F.explode(
                F.array_compact(
                    F.array(*[F.when(v.between(F.col(f"_lo_{n}"), F.col(f"_hi_{n}")), F.lit(n)) for n in names])
                )
            ).alias("_t"),
        )
        sketches = inside.groupBy(*keys, "_t").agg(
            F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.percentile_approx("_v", grid, SKETCH_ACCURACY).alias("_grid")
        )
        per_group = sketches.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("_t", F.struct("_min", "_max", "_grid")))).alias("_s")
        )
        nxt = brackets.join(counts, keys).join(per_group, keys, "left")
        cols = [*keys, "n"]
        for n in names:
            s_n = F.element_at("_s", F.lit(n))
            local = (F.col(f"_r_{n}") + 1 - F.col(f"_below_{n}")).cast("double") / F.col(f"_in_{n}").cast("double")
            lo, hi = _grid_bracket(s_n["_grid"], local, s_n["_min"], s_n["_max"])
            wide = (F.col(f"_in_{n}") > F.lit(max_bracket_rows)) & (F.col(f"_lo_{n}") < F.col(f"_hi_{n}"))
            cols += [
                F.col(f"_r_{n}"),
                F.when(wide, lo).otherwise(F.col(f"_lo_{n}")).alias(f"_lo_{n}"),
                F.when(wide, hi).otherwise(F.col(f"_hi_{n}")).alias(f"_hi_{n}"),
            ]
        brackets = nxt.select(*cols)

    which = F.array_compact(
        F.array(*[F.when(v.between(F.col(f"_lo_{n}"), F.col(f"_hi_{n}")), F.lit(n)) for n in names])
    )
    values = (
        joined.select(*keys, "_v", F.explode(which).alias("_t"))
        .groupBy(*keys, "_t", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(*keys, "_t")
        .agg(F.sort_array(F.collect_list(F.struct("_v", "_c"))).alias("_vals"))
    )
    per_target = values.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_t", "_vals"))).alias("_m"))
    result = brackets.join(counts, keys, "inner").join(per_target, keys, "left")
    out = [*keys, "n"]
    for name in names:
        out.append(_walk_to_rank(name).alias(name))
    picked = result.select(*out)
    return picked.drop("_g") if global_group else picked


def _walk_to_rank(name: str) -> Column:
    """Scan a target's sorted (value, count) bracket to the value holding its rank."""
    need = F.col(f"_r_{name}") + 1 - F.col(f"_below_{name}")
    vals = F.coalesce(F.element_at("_m", F.lit(name)), F.array())
    init = F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("double").alias("ans"))

    def step(acc, x):
        cum = acc["cum"] + x["_c"]
        ans = F.when(acc["ans"].isNull() & (cum >= need), x["_v"]).otherwise(acc["ans"])
        return F.struct(cum.alias("cum"), ans.alias("ans"))

    return F.aggregate(vals, init, step)["ans"]


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n-1)*q (the pandas default).

    On 1..8 the quartiles are 2.75, 4.5 and 6.25.
    """
    ranks: dict[str, Callable[[Column], Column]] = {}
    for name, q in probabilities.items():
        ranks[f"{name}__lo"] = lambda n, q=q: F.floor((n - 1).cast("double") * F.lit(q))
        ranks[f"{name}__hi"] = lambda n, q=q: F.ceil((n - 1).cast("double") * F.lit(q))
    picked = exact_ranked_values(df, keys, value, ranks)
    cols = [*keys, "n"]
    for name, q in probabilities.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(q)
        frac = pos - F.floor(pos)
        lo = F.col(f"{name}__lo")
        hi = F.col(f"{name}__hi")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*cols)


def approx_quartiles(profile: DataFrame, spec: UsageSpec = DEFAULT_USAGE, accuracy: int = 1_000) -> DataFrame:
    """Approximate Q1/Q2/Q3 (actual values) of each category's zero-filled monthly totals.

    One aggregation per month computes a quantile sketch for every category
    column at once; only the tiny per-month result is unpivoted.
    """
    filled = profile.fillna(0, subset=spec.duration_columns())
    aggs = [
        F.percentile_approx(F.col(f"{c}_Duration"), [0.25, 0.5, 0.75], accuracy).alias(c) for c in spec.categories
    ]
    per_month = filled.groupBy("Month").agg(*aggs)
    long = per_month.unpivot(["Month"], [F.col(c) for c in spec.categories], "Category", "_q")
    return long.select(
        "Month",
        "Category",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q2"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def box_fences(values: DataFrame, keys: list[str]) -> DataFrame:
    """Exact quartiles, IQR and 1.5 x IQR fences per group of `value`."""
    q = interpolated_quantiles(values, keys, "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *keys,
        "q1",
        "q2",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def box_summary(profile: DataFrame, spec: UsageSpec = DEFAULT_USAGE, checkpoint: bool = True) -> DataFrame:
    """Box-plot statistics per (Month, Category) of the zero-filled profile.

    Whiskers are the furthest values within the fences but never inside the
    box; `outliers` counts values outside the fences.
    """
    values = profile_values_long(profile, spec)
    if checkpoint:
        values = materialize(values, "box-values")
    keys = ["Month", "Category"]
    fences = box_fences(values, keys)
    if checkpoint:
        fences = materialize(fences, "box-fences")
    v = F.col("value").cast("double")
    # Fences have one row per (Month, Category); adaptive execution
    # broadcasts them after measuring their size.
    ext = (
        values.join(fences.select(*keys, "lower_fence", "upper_fence"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("lower_fence"), v)).alias("_wlo"),
            F.max(F.when(v <= F.col("upper_fence"), v)).alias("_whi"),
            F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"),
        )
    )
    return fences.join(ext, keys).select(
        *keys,
        "q1",
        "q2",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_high"),
        "outliers",
    )


def box_outliers(profile: DataFrame, spec: UsageSpec = DEFAULT_USAGE, checkpoint: bool = True) -> DataFrame:
    """Profile values outside their (Month, Category) fences, one row per profile row."""
    values = profile_values_long(profile, spec)
    if checkpoint:
        values = materialize(values, "box-values")
    keys = ["Month", "Category"]
    fences = box_fences(values, keys).select(*keys, "lower_fence", "upper_fence")
    v = F.col("value").cast("double")
    return (
        values.join(fences, keys)
        .filter((v < F.col("lower_fence")) | (v > F.col("upper_fence")))
        .select("Month", "Contract", "Category", F.col("value").cast("bigint").alias("value"))
    )
