"""Custom operators against brute-force versions on rows the tests build (with odd rows)."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from viewsight.operators import clustering as C
from viewsight.operators import distribution as X
from viewsight.operators import segments as G
from viewsight.operators import sketches as K
from viewsight.operators.sessions import sessions
from viewsight.plans import history, raw_log, stored_daily


def test_exact_ranked_values_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        n = [1, 2, 997, 5000][g]
        for _ in range(n):
            # heavy ties: many zeros and a few huge values
            v = 0 if rng.random() < 0.4 else rng.choice([rng.randint(-50, 50), rng.randint(0, 10**9)])
            rows.append((g, v))
    rows.append((3, None))
    df = spark.createDataFrame(rows, "g int, v bigint")
    ranks = {
        "lo": lambda n: F.lit(0),
        "mid": lambda n: F.floor((n - 1) / 2),
        "hi": lambda n: n - 1,
        "third": lambda n: F.ceil(n / 3) - 1,
    }
    got = {r["g"]: r for r in X.exact_ranked_values(df, ["g"], "v", ranks).collect()}
    for g in range(4):
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        assert got[g]["n"] == n
        assert got[g]["lo"] == vals[0]
        assert got[g]["mid"] == vals[(n - 1) // 2]
        assert got[g]["hi"] == vals[n - 1]
        assert got[g]["third"] == vals[math.ceil(n / 3) - 1]


def test_interpolated_quartiles_follow_linear_rule(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "value bigint")
    r = X.interpolated_quantiles(df, [], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (r["q1"], r["q2"], r["q3"]) == (2.75, 4.5, 6.25)


def test_approx_quartiles_within_rank_band(spark, mid_dir):
    profile = stored_daily.zero_filled_profile(spark, mid_dir).toPandas()
    got = stored_daily.approx_quartiles(spark, mid_dir).collect()
    for r in got:
        vals = np.sort(profile.loc[profile["Month"] == r["Month"], f"{r['Category']}_Duration"].to_numpy())
        n = len(vals)
        for q, v in ((0.25, r["q1"]), (0.5, r["q2"]), (0.75, r["q3"])):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert hi >= q * n - 0.01 * n and lo <= q * n + 0.01 * n


def test_tertile_scores_match_brute_force(spark, odd_dir):
    rfm = stored_daily.rfm_segments(spark, odd_dir)
    rows = rfm.collect()
    got = {r["Contract"]: r for r in G.tertile_scores(rfm).collect()}
    n = len(rows)
    rec = [r["Recency"] for r in rows]
    fre = [r["Frequency"] for r in rows]
    mon = [r["Monetary"] or 0 for r in rows]
    for r in rows:
        b_r = sum(1 for x in rec if x > r["Recency"])
        b_f = sum(1 for x in fre if x < r["Frequency"])
        b_m = sum(1 for x in mon if x < (r["Monetary"] or 0))
        scores = tuple(1 + (3 * b) // n for b in (b_r, b_f, b_m))
        g = got[r["Contract"]]
        assert (g["R_Score"], g["F_Score"], g["M_Score"]) == scores


def brute_sessions(events, gap=dt.timedelta(minutes=30)):
    out = []
    by_key = {}
    for k, t, v in events:
        by_key.setdefault(k, []).append((t, v))
    for k, evs in by_key.items():
        evs.sort()
        cur = None
        for t, v in evs:
            if cur is None or t - cur[2] > gap:
                if cur:
                    out.append(tuple(cur))
                cur = [k, t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += v
        out.append(tuple(cur))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2022, 5, 1)
    events = []
    t = base
    for _ in range(3000):  # one hot key crossing many hour chunks
        t += dt.timedelta(seconds=rng.choice([1, 60, 600, 1800, 1801, 3600, 7200]))
        events.append(("HOT", t, rng.randint(-5, 100)))
    for k in range(50):
        t = base + dt.timedelta(minutes=rng.randint(0, 600))
        for _ in range(rng.randint(1, 6)):
            t += dt.timedelta(minutes=rng.choice([0, 29, 30, 31, 90]))
            events.append((f"K{k}", t, rng.randint(0, 50)))
    df = spark.createDataFrame(events, "Contract string, event_time timestamp, TotalDuration bigint")
    got = sorted(
        tuple(r)
        for r in sessions(df, "Contract", "event_time", "TotalDuration")
        .select("Contract", "session_start", "session_end", "messages", "seconds")
        .collect()
    )
    assert got == brute_sessions(events)


def brute_kmeans(contracts, feats, k=4, rounds=100):
    order = sorted(range(len(contracts)), key=lambda i: contracts[i].encode())
    centres = []
    for i in order:
        if all(not np.array_equal(feats[i], c) for c in centres):
            centres.append(feats[i].copy())
        if len(centres) == k:
            break
    centres = np.array(centres)
    prev = None
    for _ in range(rounds):
        d = ((feats[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and np.array_equal(assign, prev):
            break
        for j in range(len(centres)):
            members = feats[assign == j]
            if len(members):
                centres[j] = members.mean(axis=0)
        prev = assign
    dist = np.sqrt(((feats - centres[assign]) ** 2).sum(axis=1))
    return assign, dist


def test_kmeans_matches_brute_force(spark, small_dir):
    feats_df = C.share_features(history.rebuilt_month(spark, small_dir))
    pdf = feats_df.toPandas()
    feats = pdf[[f"f{i}" for i in range(5)]].to_numpy()
    assign, dist = brute_kmeans(list(pdf["Contract"]), feats)
    got = {r["Contract"]: r for r in C.kmeans(feats_df).collect()}
    for c, a, d in zip(pdf["Contract"], assign, dist, strict=True):
        assert got[c]["cluster"] == a
        assert abs(got[c]["distance"] - d) < 1e-9


def test_approx_distinct_and_percentiles_within_bounds(spark, mid_dir):
    clean = raw_log.clean_log(spark, mid_dir)
    exact = {r["Date"]: r["n"] for r in clean.groupBy("Date").agg(F.countDistinct("Contract").alias("n")).collect()}
    for r in raw_log.approx_distinct_contracts_daily(spark, mid_dir).collect():
        n = exact[r["Date"]]
        assert abs(r["approx_contracts"] - n) <= (2 if n < 20 else 0.15 * n)
    cells = raw_log.daily_usage_long(spark, mid_dir).toPandas()
    for r in raw_log.approx_daily_duration_percentiles(spark, mid_dir).collect():
        vals = np.sort(cells.loc[cells["Category"] == r["Category"], "TotalDuration"].to_numpy())
        n = len(vals)
        assert r["cells"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert hi >= q * n - 0.01 * n and lo <= q * n + 0.01 * n


def test_heavy_hitters_thresholds(spark, odd_dir):
    clean = raw_log.clean_log(spark, odd_dir).toPandas()
    n = len(clean)
    counts = clean["Contract"].value_counts()
    got = {r["Contract"]: r["approx_rows"] for r in raw_log.heavy_hitter_contracts_approx(spark, odd_dir).collect()}
    for c, cnt in counts.items():
        if cnt >= 0.01 * n:
            assert c in got
        if cnt < 0.005 * n:
            assert c not in got
        if c in got:
            assert abs(got[c] - cnt) <= 0.001 * n


def test_contract_key_variants_brute_force(spark, odd_dir):
    clean = raw_log.clean_log(spark, odd_dir).toPandas()
    raw = set(clean["Contract"])
    expect = {}
    for c, cnt in clean["Contract"].value_counts().items():
        canon = unicodedata.normalize("NFKC", c).strip().upper()
        if canon != c:
            expect[c] = (canon, cnt, canon in raw)
    got = {r["raw_contract"]: (r["canonical"], r["rows"], r["canonical_seen"]) for r in raw_log.contract_key_variants(spark, odd_dir).collect()}
    assert got == expect
    assert any(seen for _, _, seen in got.values())


def test_sample_rate_per_segment(spark, mid_dir):
    rfm = stored_daily.rfm_segments(spark, mid_dir)
    sample = stored_daily.sample_contracts_by_segment(spark, mid_dir)
    sizes = {r["Segment"]: r["count"] for r in rfm.groupBy("Segment").count().collect()}
    kept = {r["Segment"]: r["count"] for r in sample.groupBy("Segment").count().collect()}
    for s, n in sizes.items():
        assert abs(kept.get(s, 0) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1
    assert sample.select("Contract").distinct().count() == sample.count()
    assert sample.join(rfm, rfm.columns, "left_anti").count() == 0
    assert K.DISTINCT_RSD <= 0.05


def test_exact_ranked_values_narrow_wide_brackets(spark):
    rng = random.Random(11)
    rows = [(g, rng.randint(0, 2000)) for g in range(2) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    ranks = {"q1": lambda n: F.floor((n - 1) / 4), "q3": lambda n: F.floor(3 * (n - 1) / 4)}
    got = {r["g"]: r for r in X.exact_ranked_values(df, ["g"], "v", ranks, max_bracket_rows=5).collect()}
    for g in range(2):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g]["q1"] == vals[(n - 1) // 4]
        assert got[g]["q3"] == vals[3 * (n - 1) // 4]


def test_canonical_daily_usage_brute_force(spark, odd_dir):
    clean = raw_log.map_category(spark, odd_dir).toPandas()
    clean = clean[clean["Category"] != "Error"].copy()
    clean["Contract"] = [unicodedata.normalize("NFKC", c).strip().upper() for c in clean["Contract"]]
    cells = clean.groupby(["Contract", "Date", "Category"])["TotalDuration"].sum()
    kept = cells[(cells >= 0) & (cells <= 86400)]
    expect = {}
    for (c, d, cat), v in kept.items():
        expect.setdefault((c, d), {})[cat] = int(v)
    got = {}
    for r in raw_log.canonical_daily_usage(spark, odd_dir).collect():
        got[(r["Contract"], r["Date"])] = {
            cat: r[f"{cat}_Duration"] for cat in ("Relax", "Movie", "Child", "Sport", "TV") if r[f"{cat}_Duration"] is not None
        }
    assert got == expect
    assert any(c != c.strip().upper() for c in raw_log.clean_log(spark, odd_dir).toPandas()["Contract"])


def test_exact_ranked_values_with_one_huge_repeated_value(spark):
    rows = [(0, 7)] * 30_000 + [(0, 1), (0, 9)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    ranks = {"lo": lambda n: F.lit(0), "mid": lambda n: F.floor((n - 1) / 2), "hi": lambda n: n - 1}
    got = X.exact_ranked_values(df, ["g"], "v", ranks, max_bracket_rows=10).first()
    assert (got["lo"], got["mid"], got["hi"]) == (1, 7, 9)
