"""Jobs that combine the stored daily table with daily rows rebuilt from the raw log.

The stored table holds March 2022 and an early partial load of 1-10 April;
the raw log holds April. Each job takes the session and the folder holding
the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.operators import clustering as C
from viewsight.operators import daily as D
from viewsight.operators import history as H
from viewsight.operators import quality as Q
from viewsight.operators import ranking as K
from viewsight.operators import rfm as R
from viewsight.operators.activity import day_seconds
from viewsight.sources import tables
from viewsight.plans.raw_log import VALIDATED_LOG_SQL
from viewsight.spec import DEFAULT_USAGE, duration_column

STORED_MONTH = "2022-03"
REBUILT_MONTH = "2022-04"
EARLY_LOAD_END = dt.date(2022, 4, 10)


def rebuilt_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily usage rows rebuilt from the raw log (all dated files)."""
    return D.daily_wide(Q.clean_records(tables.view_log(spark, base_dir)))


def rebuilt_days(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Daily usage rows of a period; files are named after their day, so only those of the period are read."""
    log = tables.view_log(spark, base_dir).filter(F.col("file_name").between(f"{start:%Y%m%d}.json", f"{end:%Y%m%d}.json"))
    return H.in_dates(D.daily_wide(Q.clean_records(log)), start, end)


def rebuilt_month(spark: SparkSession, base_dir: str, month: str = REBUILT_MONTH) -> DataFrame:
    return rebuilt_days(spark, base_dir, *R.month_period(month))


def stored_month(spark: SparkSession, base_dir: str, month: str = STORED_MONTH) -> DataFrame:
    start, end = R.month_period(month)
    return H.in_dates(tables.usage_daily(spark, base_dir), start, end)


def union_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows before April followed by the April rows rebuilt from the raw files."""
    start, _ = R.month_period(REBUILT_MONTH)
    stored = tables.usage_daily(spark, base_dir).filter(F.col("Date") < F.lit(start))
    return H.union_history(stored, rebuilt_month(spark, base_dir))


def daily_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early stored load of 1-10 April against the same days rebuilt from the raw files."""
    start, _ = R.month_period(REBUILT_MONTH)
    stored = H.in_dates(tables.usage_daily(spark, base_dir), start, EARLY_LOAD_END)
    rebuilt = rebuilt_days(spark, base_dir, start, EARLY_LOAD_END)
    return H.reconcile(stored, rebuilt)


def daily_usage_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table merged with a fresh load from the raw log (fresh rows win per key)."""
    return H.upsert(tables.usage_daily(spark, base_dir), rebuilt_daily(spark, base_dir))


def _two_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.two_period_measures(stored_month(spark, base_dir), rebuilt_month(spark, base_dir))


def taste_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts whose set of watched categories changed from March (stored) to April (raw)."""
    return H.taste_changes(_two_months(spark, base_dir))


def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """March (stored) and April (raw) seconds per contract and their difference."""
    m = _two_months(spark, base_dir)
    march = F.when(F.col("rows_0") > 0, F.col("seconds_0"))
    april = F.when(F.col("rows_1") > 0, F.col("seconds_1"))
    zero = F.lit(0).cast("bigint")
    return m.select(
        "Contract",
        march.alias("march_seconds"),
        april.alias("april_seconds"),
        (F.coalesce(april, zero) - F.coalesce(march, zero)).alias("change"),
    )


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts per (March segment, April segment); 'None' where a month has no row."""
    m = _two_months(spark, base_dir)
    s0, e0 = R.month_period(STORED_MONTH)
    s1, e1 = R.month_period(REBUILT_MONTH)
    pairs = m.select(
        H.side_segment(0, e0, (e0 - s0).days + 1).alias("march_segment"),
        H.side_segment(1, e1, (e1 - s1).days + 1).alias("april_segment"),
    )
    return pairs.groupBy("march_segment", "april_segment").agg(F.count(F.lit(1)).alias("contracts"))


def log_to_segments(spark: SparkSession, base_dir: str, month: str = REBUILT_MONTH) -> DataFrame:
    """RFM scores and segment per contract for a month, straight from the raw log."""
    return R.rfm_for_month(rebuilt_month(spark, base_dir, month), month)


def heavy_viewers_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k contracts with the most April seconds (ties by Contract)."""
    per = rebuilt_month(spark, base_dir).groupBy("Contract").agg(F.sum(day_seconds()).alias("seconds"))
    per = per.filter(F.col("seconds").isNotNull())
    return K.top_k(per, [F.col("seconds").desc(), F.col("Contract").asc()], k).select("rank", "Contract", "seconds")


def top_contracts_per_category(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k heaviest April viewers of each category."""
    spec = DEFAULT_USAGE
    per = rebuilt_month(spark, base_dir).groupBy("Contract").agg(
        *[F.sum(duration_column(c)).alias(c) for c in spec.categories]
    )
    long = per.unpivot(["Contract"], list(spec.categories), "Category", "seconds").filter(
        F.col("seconds").isNotNull()
    )
    ranked = K.top_k_per_group(long, ["Category"], [F.col("seconds").desc(), F.col("Contract").asc()], k)
    return ranked.select("Category", "rank", "Contract", "seconds")


def category_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """April seconds and viewers per day and category (aggregate wide, unpivot the small result)."""
    spec = DEFAULT_USAGE
    aggs = []
    for c in spec.categories:
        aggs.append(
            F.struct(F.sum(duration_column(c)).alias("s"), F.count(duration_column(c)).alias("n")).alias(c)
        )
    per_day = rebuilt_month(spark, base_dir).groupBy("Date").agg(*aggs)
    long = per_day.unpivot(["Date"], list(spec.categories), "Category", "_v")
    return long.filter(F.col("_v.n") > 0).select(
        "Date", "Category", F.col("_v.s").alias("seconds"), F.col("_v.n").alias("contracts")
    )


def usage_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Four viewing-mix clusters of April contracts by k-means on category shares."""
    return C.kmeans(C.share_features(rebuilt_month(spark, base_dir)), k=k)



# --- Expected-result SQL (DuckDB, over views named like the tables) -------

# `daily` is the rebuilt daily table; `april` its April rows, `march` the stored March rows.
_TWO_MONTHS = (
    VALIDATED_LOG_SQL
    + """, april AS (SELECT * FROM daily WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'),
march AS (SELECT * FROM usage_daily WHERE Date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'),
both_months AS (SELECT 0 AS side, * FROM march UNION ALL SELECT 1, * FROM april),
per AS (
  SELECT Contract, side, count(*) AS n, max(Date) AS last_date, count(DISTINCT Date) AS days,
    sum(CASE WHEN Relax_Duration IS NULL AND Movie_Duration IS NULL AND Child_Duration IS NULL
                  AND Sport_Duration IS NULL AND TV_Duration IS NULL THEN NULL
             ELSE coalesce(Relax_Duration, 0) + coalesce(Movie_Duration, 0) + coalesce(Child_Duration, 0)
                + coalesce(Sport_Duration, 0) + coalesce(TV_Duration, 0) END) AS seconds,
    concat_ws('-',
      CASE WHEN count(Child_Duration) > 0 THEN 'Child' END, CASE WHEN count(Movie_Duration) > 0 THEN 'Movie' END,
      CASE WHEN count(Relax_Duration) > 0 THEN 'Relax' END, CASE WHEN count(Sport_Duration) > 0 THEN 'Sport' END,
      CASE WHEN count(TV_Duration) > 0 THEN 'TV' END) AS taste,
    count(Child_Duration) > 0 AS u_child, count(Movie_Duration) > 0 AS u_movie, count(Relax_Duration) > 0 AS u_relax,
    count(Sport_Duration) > 0 AS u_sport, count(TV_Duration) > 0 AS u_tv
  FROM both_months GROUP BY Contract, side
), seg AS (
  SELECT *, CASE WHEN r + f + m >= 6 THEN 'High' WHEN r + f + m = 5 THEN 'Mid' ELSE 'Low' END AS segment FROM (
    SELECT *,
      CASE WHEN (CASE side WHEN 0 THEN DATE '2022-03-31' ELSE DATE '2022-04-30' END) - last_date <= 5 THEN 3
           WHEN (CASE side WHEN 0 THEN DATE '2022-03-31' ELSE DATE '2022-04-30' END) - last_date <= 14 THEN 2
           ELSE 1 END AS r,
      CASE WHEN days >= 15 THEN 3 WHEN days >= 6 THEN 2 ELSE 1 END AS f,
      CASE WHEN seconds * 10 >= 6 * (CASE side WHEN 0 THEN 31 ELSE 30 END) * 86400 THEN 3
           WHEN seconds * 10 >= 3 * (CASE side WHEN 0 THEN 31 ELSE 30 END) * 86400 THEN 2 ELSE 1 END AS m
    FROM per)
)
"""
)

UNION_DAILY_HISTORY_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT * FROM usage_daily WHERE Date < DATE '2022-04-01'
UNION ALL SELECT * FROM daily WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'"""
)

DAILY_LOAD_RECONCILIATION_SQL = (
    VALIDATED_LOG_SQL
    + """, s AS (SELECT DISTINCT * FROM usage_daily WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-10'),
r AS (SELECT * FROM daily WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-10'),
sec AS (
  SELECT *, CASE WHEN Relax_Duration IS NULL AND Movie_Duration IS NULL AND Child_Duration IS NULL
                      AND Sport_Duration IS NULL AND TV_Duration IS NULL THEN NULL
                 ELSE coalesce(Relax_Duration, 0) + coalesce(Movie_Duration, 0) + coalesce(Child_Duration, 0)
                    + coalesce(Sport_Duration, 0) + coalesce(TV_Duration, 0) END AS secs
  FROM (SELECT 0 AS side, * FROM s UNION ALL SELECT 1, * FROM r)
), k AS (
  SELECT Contract, Date,
    count(*) FILTER (WHERE side = 0) AS ns, count(*) FILTER (WHERE side = 1) AS nr,
    coalesce(sum(secs) FILTER (WHERE side = 0), 0) AS ss, coalesce(sum(secs) FILTER (WHERE side = 1), 0) AS sr
  FROM sec GROUP BY Contract, Date
), eq AS (
  SELECT s.Contract, s.Date, count(*) AS n_equal FROM s JOIN r ON s.Contract = r.Contract AND s.Date = r.Date
    AND s.Relax_Duration IS NOT DISTINCT FROM r.Relax_Duration AND s.Movie_Duration IS NOT DISTINCT FROM r.Movie_Duration
    AND s.Child_Duration IS NOT DISTINCT FROM r.Child_Duration AND s.Sport_Duration IS NOT DISTINCT FROM r.Sport_Duration
    AND s.TV_Duration IS NOT DISTINCT FROM r.TV_Duration
  GROUP BY s.Contract, s.Date
)
SELECT k.Contract, k.Date,
  CASE WHEN nr = 0 THEN 'only_stored' WHEN ns = 0 THEN 'only_rebuilt'
       WHEN coalesce(eq.n_equal, 0) = ns THEN 'same' ELSE 'different' END AS status,
  CAST(sr - ss AS BIGINT) AS diff_seconds
FROM k LEFT JOIN eq ON k.Contract = eq.Contract AND k.Date = eq.Date"""
)

DAILY_USAGE_UPSERT_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT * FROM daily
UNION ALL
SELECT DISTINCT * FROM usage_daily s
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.Contract = s.Contract AND d.Date = s.Date)"""
)

TASTE_CHANGES_SQL = (
    _TWO_MONTHS
    + """SELECT a.Contract, a.taste AS march_taste, b.taste AS april_taste,
  concat_ws('-', CASE WHEN b.u_child AND NOT a.u_child THEN 'Child' END,
    CASE WHEN b.u_movie AND NOT a.u_movie THEN 'Movie' END, CASE WHEN b.u_relax AND NOT a.u_relax THEN 'Relax' END,
    CASE WHEN b.u_sport AND NOT a.u_sport THEN 'Sport' END, CASE WHEN b.u_tv AND NOT a.u_tv THEN 'TV' END) AS added,
  concat_ws('-', CASE WHEN a.u_child AND NOT b.u_child THEN 'Child' END,
    CASE WHEN a.u_movie AND NOT b.u_movie THEN 'Movie' END, CASE WHEN a.u_relax AND NOT b.u_relax THEN 'Relax' END,
    CASE WHEN a.u_sport AND NOT b.u_sport THEN 'Sport' END, CASE WHEN a.u_tv AND NOT b.u_tv THEN 'TV' END) AS dropped
FROM per a JOIN per b ON a.Contract = b.Contract AND a.side = 0 AND b.side = 1
WHERE a.taste <> b.taste"""
)

MONTH_OVER_MONTH_CHANGE_SQL = (
    _TWO_MONTHS
    + """SELECT Contract,
  CAST(max(seconds) FILTER (WHERE side = 0) AS BIGINT) AS march_seconds,
  CAST(max(seconds) FILTER (WHERE side = 1) AS BIGINT) AS april_seconds,
  CAST(coalesce(max(seconds) FILTER (WHERE side = 1), 0) - coalesce(max(seconds) FILTER (WHERE side = 0), 0)
       AS BIGINT) AS change
FROM per GROUP BY Contract"""
)

SEGMENT_MIGRATION_SQL = (
    _TWO_MONTHS
    + """SELECT coalesce(max(segment) FILTER (WHERE side = 0), 'None') AS march_segment,
       coalesce(max(segment) FILTER (WHERE side = 1), 'None') AS april_segment, Contract
FROM seg GROUP BY Contract"""
)
SEGMENT_MIGRATION_SQL = (
    "SELECT march_segment, april_segment, count(*) AS contracts FROM ("
    + SEGMENT_MIGRATION_SQL
    + ") GROUP BY 1, 2"
)

HEAVY_VIEWERS_TOP_K_SQL = (
    _TWO_MONTHS
    + """SELECT CAST(rank AS INTEGER) AS rank, Contract, seconds FROM (
  SELECT Contract, CAST(seconds AS BIGINT) AS seconds,
         row_number() OVER (ORDER BY seconds DESC, Contract COLLATE C ASC) AS rank
  FROM per WHERE side = 1 AND seconds IS NOT NULL) WHERE rank <= 100"""
)

TOP_CONTRACTS_PER_CATEGORY_SQL = (
    _TWO_MONTHS
    + """, l AS (
  SELECT Contract, 'Child' AS Category, sum(Child_Duration) AS s FROM april GROUP BY Contract
  UNION ALL SELECT Contract, 'Movie', sum(Movie_Duration) FROM april GROUP BY Contract
  UNION ALL SELECT Contract, 'Relax', sum(Relax_Duration) FROM april GROUP BY Contract
  UNION ALL SELECT Contract, 'Sport', sum(Sport_Duration) FROM april GROUP BY Contract
  UNION ALL SELECT Contract, 'TV', sum(TV_Duration) FROM april GROUP BY Contract
)
SELECT Category, CAST(rank AS INTEGER) AS rank, Contract, CAST(s AS BIGINT) AS seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY Category ORDER BY s DESC, Contract COLLATE C ASC) AS rank
  FROM l WHERE s IS NOT NULL) WHERE rank <= 10"""
)

CATEGORY_DAILY_TREND_SQL = (
    _TWO_MONTHS
    + """, l AS (
  SELECT Date, 'Child' AS Category, Child_Duration AS v FROM april
  UNION ALL SELECT Date, 'Movie', Movie_Duration FROM april
  UNION ALL SELECT Date, 'Relax', Relax_Duration FROM april
  UNION ALL SELECT Date, 'Sport', Sport_Duration FROM april
  UNION ALL SELECT Date, 'TV', TV_Duration FROM april
)
SELECT Date, Category, CAST(sum(v) AS BIGINT) AS seconds, count(v) AS contracts
FROM l GROUP BY Date, Category HAVING count(v) > 0"""
)

LOG_TO_SEGMENTS_SQL = (
    _TWO_MONTHS
    + """SELECT Contract, CAST(DATE '2022-04-30' - last_date AS INTEGER) AS Recency, CAST(days AS INTEGER) AS Frequency,
  CAST(seconds AS BIGINT) AS Monetary, r AS R_Score, f AS F_Score, m AS M_Score,
  concat_ws(',', r, f, m) AS RFM_CELL, printf('%.2f', (r + f + m) / 3.0) AS RFM_SCORE, segment AS Segment
FROM seg WHERE side = 1"""
)
