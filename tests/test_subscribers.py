"""Groups of contracts, churn risk, recommendations and the overview of subscribers, against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import math
from collections import defaultdict

import numpy as np
import pytest

from sql_check import compare
from viewsight.operators.churn import fit_logistic
from viewsight.operators.devices import linked_contracts
from viewsight.operators.overview import subscriber_overview
from viewsight.operators.quality import clean_records
from viewsight.operators.recommendations import recommend_apps
from viewsight.plans import feed, history, jobs, raw_log, segment_history, stored_daily, stored_loads, subscribers
from viewsight.sources import files, tables
from viewsight.streaming.messages import on_time, parse

LABELS = ["Child", "Movie", "Relax", "Sport", "TV"]


def groups_of(pairs: set[tuple[str, str]]) -> set[tuple]:
    """(contract, group, contracts, devices) by joining sets one pair at a time."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for contract, mac in pairs:
        parent[root(("contract", contract))] = root(("mac", mac))
    members = defaultdict(lambda: (set(), set()))
    for contract, mac in pairs:
        members[root(("mac", mac))][0].add(contract)
        members[root(("mac", mac))][1].add(mac)
    return {(c, min(cs, key=str.encode), len(cs), len(macs)) for cs, macs in members.values() if len(cs) > 1 for c in cs}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_linked_contracts(spark, request, which):
    base = request.getfixturevalue(which)
    rows = clean_records(tables.view_log(spark, base), keep_mac=True).select("Contract", "Mac").distinct().collect()
    usable = {(c, m) for c, m in rows if m and "None" not in m and "NULL" not in m and m.strip(" \t\n\r\f\v").lower() != "nan"}
    got = [tuple(r) for r in subscribers.linked_contracts(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == groups_of(usable)


def test_box_of_thousands_and_long_chain(spark):
    """Made-up records: one box with 5,000 contracts, a chain of 40 contracts, a pair and a contract alone."""
    pairs = {(f"shop{i}", "hot") for i in range(5000)} | {(f"chain{(i * 7) % 40:02}", f"m{j:02}") for i in range(40) for j in ((i * 7) % 40, (i * 7) % 40 + 1)}
    pairs |= {("é", "p"), ("z", "p"), ("alone", "q"), ("alone", "r")}
    rows = spark.createDataFrame([*pairs, *list(pairs)[:9], ("alone", None), ("z", "NULL"), ("alone", "NULL")], "Contract string, Mac string")
    assert {tuple(r) for r in linked_contracts(rows).collect()} == groups_of(pairs)


def minimum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights at the lowest penalised log loss, by many accelerated gradient steps."""
    x = np.column_stack([np.ones(len(y)), x])
    b = ahead = np.zeros(x.shape[1])
    ridge = np.array([0.0] + [0.002] * (x.shape[1] - 1))
    rate = 1 / (np.linalg.eigvalsh(x.T @ x / len(y)).max() / 4 + 0.002)
    for i in range(200_000):
        gradient = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y) + ridge * ahead
        new = ahead - rate * gradient
        if gradient @ (new - b) > 0:
            ahead = new  # start anew where the steps overshoot
        else:
            ahead = new + i / (i + 3) * (new - b)
        b = new
        if abs(gradient).max() < 1e-12:
            break
    return b


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_churn_risk(spark, request, which):
    base = request.getfixturevalue(which)
    march = {r.Contract: r for r in stored_daily.rfm_segments(spark, base).collect()}
    april = {r.Contract: r for r in history.log_to_segments(spark, base).collect()}

    def features(r, days):
        return [r.Recency / days, r.Frequency / days, (r.Monetary or 0) / (86400 * days)]

    y = np.array([c not in april for c in march], float)
    assert 0 < y.mean() < 1
    b = minimum(np.array([features(r, 31) for r in march.values()]), y)
    got = subscribers.churn_risk(spark, base).collect()
    assert {(r.Contract, r.Recency, r.Frequency, r.Monetary) for r in got} == {(c, r.Recency, r.Frequency, r.Monetary) for c, r in april.items()}
    for r in got:
        assert r.churn_risk == pytest.approx(1 / (1 + math.exp(-b[0] - np.dot(b[1:], features(r, 30)))), abs=1e-6)


def test_fit_of_equal_labels_and_of_separable_rows(spark):
    rows = [(i / 50, (i % 7) / 7, int(i > 25)) for i in range(50)]
    df = spark.createDataFrame(rows, "u double, v double, y int")
    assert fit_logistic(df, "y", ["u", "v"]) == pytest.approx(minimum(np.array(rows)[:, :2], np.array(rows)[:, 2]), abs=1e-6)
    assert fit_logistic(df.filter("y = 1"), "y", ["u", "v"])[0] == math.inf
    assert fit_logistic(df.filter("y = 0"), "y", ["u", "v"])[0] == -math.inf
    assert fit_logistic(df.limit(0), "y", ["u", "v"])[0] == -math.inf


def test_recommendations_with_unused_apps(spark):
    days = [("a", dt.date(2022, 4, 1), "X"), ("a", dt.date(2022, 4, 1), "X"), ("b", dt.date(2022, 4, 1), "X"), ("b", dt.date(2022, 4, 2), "Y"), ("c", None, "other")]
    rows = spark.createDataFrame(days, "Contract string, Date date, AppName string")
    got = {(r.Contract, r.AppName): r.score for r in recommend_apps(rows, ["X", "Y", "Z"]).collect()}
    assert got == {("a", "Y"): pytest.approx(1 / math.sqrt(2)), ("a", "Z"): 0, ("b", "Z"): 0}
    assert recommend_apps(rows, []).collect() == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_subscriber_overview(spark, request, which):
    base = request.getfixturevalue(which)
    days = defaultdict(list)
    for r in history.union_daily_history(spark, base).collect():
        days[r.Contract].append(r)
    boxes = {r.Contract: r.devices for r in raw_log.devices_per_contract(spark, base).collect()}
    latest = {r.Contract: (r.last_event_time, r.last_app) for r in feed.feed_latest_activity(spark, base).collect()}
    segments = [{r.Contract: r.Segment for r in df.collect()} for df in (stored_daily.rfm_segments(spark, base), history.log_to_segments(spark, base))]
    expected = {}
    for c in {*days, *boxes, *latest}:
        found = [None] * 10
        if rows := days.get(c):
            values = {x: [r[f"{x}_Duration"] for r in rows if r[f"{x}_Duration"] is not None] for x in LABELS}
            sums = {x: sum(v) for x, v in values.items() if v}
            top = [x for x in LABELS if not sums or sums.get(x) == max(sums.values())]
            dates = {r.Date for r in rows}
            found = [min(dates), max(dates), len(dates), *map(sums.get, LABELS), "-".join(x for x in LABELS if x in sums), "-".join(top)]
        expected[c] = (*found, *(s.get(c, "None") for s in segments), boxes.get(c), *latest.get(c, (None, None)))
    got = stored_loads.subscriber_overview(spark, base)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected and got.count() == len(expected)


def test_overview_of_contracts_in_one_source_only(spark):
    """Made-up rows."""
    when = dt.datetime(2022, 5, 1, 12)
    history_rows = spark.createDataFrame([("a", dt.date(2022, 3, 5), 0, None, None, None, None)], tables.DAILY_USAGE_SCHEMA)
    boxes = spark.createDataFrame([("b", 0, 1)], "Contract string, devices long, records long")
    latest = spark.createDataFrame([("c", when, "VOD", 1)], "Contract string, last_event_time timestamp, last_app string, messages long")
    got = subscriber_overview(history_rows, boxes, latest, {"march": (dt.date(2022, 3, 1), dt.date(2022, 3, 31))})
    day, nothing = dt.date(2022, 3, 5), [None] * 10
    assert sorted(map(tuple, got.collect())) == [
        ("a", day, day, 1, None, None, 0, None, None, "Relax", "Relax", "Low", None, None, None),
        ("b", *nothing, "None", 0, None, None),
        ("c", *nothing, "None", None, when, "VOD"),
    ]


def test_failed_replacement_leaves_the_table(spark, scratch):
    files.replace_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception, match="made up"):
        files.replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('made up'), id) as id"), f"{scratch}/t")
    assert files.read_replaced(spark, f"{scratch}/t", "id long").count() == 3
    files.replace_table(spark.range(4), f"{scratch}/t")
    assert files.read_replaced(spark, f"{scratch}/t", "id long").count() == 4


def test_monthly_profile_load(spark, odd_dir, small_dir):
    for base in (odd_dir, small_dir):
        assert not compare(stored_loads.monthly_profile_load(spark, base), base, stored_daily.MONTHLY_PROFILE_SQL)


def test_months_load_in_any_order_and_again(spark, small_dir, scratch):
    daily = tables.usage_daily(spark, small_dir)
    expected = stored_daily.monthly_profile(spark, small_dir)
    table, csv = f"{scratch}/profile", f"{scratch}/csv"

    def stored(path=table):
        return sorted(map(tuple, jobs.read_profile(spark, path, expected.schema).collect()), key=str)

    for month in ("2022-04", "2022-03", "2022-04"):
        jobs.load_profile_month(daily, month, table, csv)
    assert stored() == sorted(map(tuple, expected.collect()), key=str)
    exported = files.read_csv(spark, f"{csv}/2022-04", expected.schema)
    assert exported.count() == expected.filter("Month = '2022-04'").count()
    # The rows of April are gone from the daily table.
    jobs.load_profile_month(daily.filter("Date < '2022-04-01'"), "2022-04", table, csv)
    assert stored() == sorted(map(tuple, expected.filter("Month = '2022-03'").collect()), key=str)
    assert files.read_csv(spark, f"{csv}/2022-04", expected.schema).count() == 0
    lines = [open(path, encoding="utf-8").read().splitlines() for path in glob.glob(f"{csv}/2022-04/*.csv")]
    assert [",".join(expected.columns)] in lines
    assert sum(len(open(path, encoding="utf-8").read().splitlines()) - 1 for path in glob.glob(f"{csv}/2022-03/*.csv")) == expected.filter("Month = '2022-03'").count()


def segment_on(rows: list, day: dt.date) -> str | None:
    recent = [r for r in rows if day - dt.timedelta(30) < r.Date <= day]
    if not recent:
        return None
    away, active = (day - max(r.Date for r in recent)).days, len({r.Date for r in recent})
    seconds = sum(x or 0 for r in recent for x in r[2:])
    score = (3 if away < 6 else 2 if away < 15 else 1) + (3 if active > 14 else 2 if active > 5 else 1) + (3 if seconds >= 1_555_200 else 2 if seconds >= 777_600 else 1)
    return "High" if score >= 6 else "Mid" if score == 5 else "Low"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_segment_history(spark, request, which):
    base = request.getfixturevalue(which)
    days = defaultdict(list)
    for r in history.union_daily_history(spark, base).collect():
        days[r.Contract].append(r)
    calendar = [dt.date(2022, 3, 30) + dt.timedelta(i) for i in range(32)]
    expected = set()
    for c, rows in days.items():
        found = [segment_on(rows, day) for day in calendar]
        starts = [i for i in range(32) if i == 0 or found[i] != found[i - 1]]
        expected |= {(c, found[i], calendar[i], calendar[j - 1]) for i, j in zip(starts, [*starts[1:], 32]) if found[i]}
    got = [tuple(r) for r in stored_loads.segment_history(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_days_are_added_once_and_in_order(spark, scratch, small_dir):
    daily, root, day = history.union_daily_history(spark, small_dir), f"{scratch}/runs", dt.date(2022, 4, 2)
    assert segment_history.read(spark, root).count() == 0
    segment_history.start(daily, root, day, day)
    for more in (1, 2, 1, 2, 0):
        segment_history.add_day(daily, root, day + dt.timedelta(more))
    expected = segment_history.segment_runs(daily, day, day + dt.timedelta(2))
    assert sorted(map(tuple, segment_history.read(spark, root).collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(ValueError, match="does not follow"):
        segment_history.add_day(daily, root, day + dt.timedelta(9))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_returning_subscribers(spark, request, which):
    base = request.getfixturevalue(which)
    last, first = {}, {}
    for r in history.union_daily_history(spark, base).collect():
        last[r.Contract] = max(r.Date, last.get(r.Contract, r.Date))
    for r in on_time(parse(tables.log_feed(spark, base))).filter("Category <> 'Error'").collect():
        first[r.Contract] = min((r.event_time, r.seq, r.AppName), first.get(r.Contract, (dt.datetime.max,)))
    away = {c: (first[c][0].date() - last[c]).days for c in {*first} & {*last}}
    expected = {(c, last[c], first[c][0], first[c][2], n) for c, n in away.items() if n >= 15}
    got = [tuple(r) for r in stored_loads.feed_returning_subscribers(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected and expected
