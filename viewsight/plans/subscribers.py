"""Jobs that model subscribers: who belongs together, who may leave, what they may like.

Each takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.operators import churn, devices, reach, recommendations
from viewsight.operators import daily as D
from viewsight.operators import quality as Q
from viewsight.operators import rfm as R
from viewsight.operators.history import in_dates
from viewsight.plans.history import REBUILT_MONTH, STORED_MONTH, rebuilt_month, stored_month
from viewsight.plans.raw_log import VALIDATED_LOG_SQL
from viewsight.sources import tables


def linked_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of contracts that share set-top boxes, directly or through others, such as one household or reseller."""
    return devices.linked_contracts(Q.clean_records(tables.view_log(spark, base_dir), keep_mac=True))


def churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of leaving of every April subscriber, learned from the March subscribers who did not come back."""
    months = STORED_MONTH, REBUILT_MONTH
    march, april = (R.rfm_for_month(rows(spark, base_dir), month) for rows, month in zip((stored_month, rebuilt_month), months))
    days = [R.month_period(month)[1].day for month in months]
    return churn.churn_risk(march, april, *days)


def app_recommendations(spark: SparkSession, base_dir: str, month: str = REBUILT_MONTH) -> DataFrame:
    """Scores of the mapped apps that each subscriber of a month has not used, by their audience's likeness to that of the used ones."""
    catalog = tables.app_catalog(spark, base_dir).filter("is_mapped").select("app_name").distinct()
    apps = sorted(row["app_name"] for row in catalog.collect())  # the catalog is small and fixed
    rows = in_dates(Q.clean_records(tables.view_log(spark, base_dir)), *R.month_period(month))
    return recommendations.recommend_apps(rows, apps)


def campaign_reach(spark: SparkSession, base_dir: str, month: str = REBUILT_MONTH) -> DataFrame:
    """Subscribers who watched each category at least once, for every possible campaign period of a month."""
    start, end = R.month_period(month)
    cells = D.bounded_totals(D.category_totals(Q.clean_records(tables.view_log(spark, base_dir))))
    return reach.period_reach(cells, start, end)


# --- Expected-result SQL (DuckDB, over views named like the tables) -------

APP_RECOMMENDATIONS_SQL = (
    VALIDATED_LOG_SQL
    + """, apps AS (SELECT app_name AS app FROM app_catalog WHERE is_mapped),
n AS (
  SELECT Contract, AppName AS app, count(DISTINCT Date) AS n FROM clean
  WHERE AppName IN (SELECT app FROM apps) AND Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30' GROUP BY ALL
), norm AS (SELECT app, sum(n * n) AS s FROM n GROUP BY app),
likeness AS (
  SELECT x.app AS a, y.app AS b, sum(x.n * y.n) / sqrt(any_value(p.s) * any_value(q.s)) AS sim
  FROM n x JOIN n y USING (Contract) JOIN norm p ON p.app = x.app JOIN norm q ON q.app = y.app GROUP BY ALL
)
SELECT u.Contract, b.app AS AppName, sum(u.n * coalesce(sim, 0)) / sum(u.n) AS score
FROM n u CROSS JOIN apps b LEFT JOIN likeness l ON l.a = u.app AND l.b = b.app
WHERE NOT EXISTS (SELECT 1 FROM n v WHERE v.Contract = u.Contract AND v.app = b.app)
GROUP BY u.Contract, b.app"""
)

CAMPAIGN_REACH_SQL = (
    VALIDATED_LOG_SQL
    + """, watched AS (
  SELECT Contract, Date, unnest([Category, 'All']) AS Category FROM cells WHERE TotalDuration BETWEEN 0 AND 86400
), x AS (SELECT DISTINCT * FROM watched),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2022-04-01', DATE '2022-05-01', INTERVAL 1 DAY) t(d))
SELECT f.d AS from_date, t.d AS to_date, k AS Category, count(DISTINCT Contract) AS contracts, count(Contract) AS contract_days
FROM days f JOIN days t ON f.d <= t.d CROSS JOIN (SELECT unnest(['Child', 'Movie', 'Relax', 'Sport', 'TV', 'All']) AS k)
LEFT JOIN x ON x.Category = k AND x.Date BETWEEN f.d AND t.d GROUP BY ALL"""
)
