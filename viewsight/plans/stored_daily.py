"""Jobs over the stored daily usage table: profiles, RFM, distributions, activity.

Each job takes the session and the folder holding the tables (plus optional
parameters such as the scored month) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.operators import activity as A
from viewsight.operators import daily as D
from viewsight.operators import distribution as X
from viewsight.operators import profile as P
from viewsight.operators import ranking as K
from viewsight.operators import rfm as R
from viewsight.operators import segments as G
from viewsight.sources import tables
from viewsight.spec import DEFAULT_USAGE, duration_column

SCORED_MONTH = "2022-03"
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20220331


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.usage_daily(spark, base_dir)


def _profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.monthly_profile(_daily(spark, base_dir))


def unpivot_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five rows per stored daily row, one per category, NULL cells kept."""
    return D.wide_to_long(_daily(spark, base_dir))


def period_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per month, contract and category; NULL where a category was never used."""
    return P.period_totals_long(_daily(spark, base_dir))


def pivot_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per month and contract with one total column per category."""
    return P.period_totals_wide(_daily(spark, base_dir))


def contract_taste(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories each contract used in a month, as fixed-order text."""
    return P.with_taste(P.period_totals_wide(_daily(spark, base_dir))).select("Month", "Contract", "Taste")


def most_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract's most watched category per month, ties all included."""
    return P.with_most_watch(P.period_totals_wide(_daily(spark, base_dir))).select("Month", "Contract", "Most_watch")


def monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, taste and favourite per month and contract (a row per tied favourite)."""
    return _profile(spark, base_dir)


def zero_filled_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly profile with NULL totals replaced by zero."""
    return P.zero_filled(_profile(spark, base_dir))


def top_tastes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most common tastes per month."""
    return K.top_tastes(_profile(spark, base_dir), 5)


def most_watch_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows per favourite category per month, largest first."""
    return K.most_watch_distribution(_profile(spark, base_dir))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each category's zero-filled monthly totals."""
    return X.approx_quartiles(_profile(spark, base_dir))


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot statistics of each category's monthly totals."""
    return X.box_summary(_profile(spark, base_dir))


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly category totals outside the box-plot fences."""
    return X.box_outliers(_profile(spark, base_dir))


def rfm_segments(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Recency, frequency and monetary scores and segment per contract for one month."""
    return R.rfm_for_month(_daily(spark, base_dir), month)


def recency_score(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    return rfm_segments(spark, base_dir, month).select("Contract", "Recency", "R_Score")


def frequency_score(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    return rfm_segments(spark, base_dir, month).select("Contract", "Frequency", "F_Score")


def monetary_score(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    return rfm_segments(spark, base_dir, month).select("Contract", "Monetary", "M_Score")


def contract_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per month and contract over all categories (NULL when none)."""
    daily = _daily(spark, base_dir)
    return daily.groupBy(P.month_of("Date").alias("Month"), "Contract").agg(
        F.sum(A.day_seconds()).alias("Monetary")
    )


def segment_score_means(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    return R.segment_score_means(rfm_segments(spark, base_dir, month))


def segment_distribution(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Subscribers per segment in the order Low, Mid, High."""
    return R.segment_sizes(rfm_segments(spark, base_dir, month))


def rfm_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and segment per contract for every calendar month present."""
    return R.rfm_every_month(_daily(spark, base_dir))


def rfm_cell_distribution(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    rows = rfm_segments(spark, base_dir, month)
    return rows.groupBy("RFM_CELL").agg(F.max("Segment").alias("Segment"), F.count(F.lit(1)).alias("contracts"))


def sample_contracts_by_segment(
    spark: SparkSession, base_dir: str, month: str = SCORED_MONTH, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """An independent Bernoulli sample of RFM rows with the same rate in every segment."""
    return G.stratified_sample(rfm_segments(spark, base_dir, month), "Segment", fraction, SAMPLE_SEED)


def tertile_rfm_scores(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Scores from the data's own tertiles: 1 + floor(3 x contracts strictly worse / n)."""
    return G.tertile_scores(rfm_segments(spark, base_dir, month))


def taste_by_segment(spark: SparkSession, base_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Contracts per (segment, taste) for one month, from a single per-contract aggregate."""
    return G.taste_by_segment(_daily(spark, base_dir), month)


def latest_active_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.latest_rows(_daily(spark, base_dir))


def active_day_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.number_active_days(_daily(spark, base_dir))


def active_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.active_day_counts(_daily(spark, base_dir))


def daily_active_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_active_contracts(_daily(spark, base_dir))


def new_contracts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.new_contracts_per_day(_daily(spark, base_dir))


def usage_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.usage_streaks(_daily(spark, base_dir))


def rolling_7day_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.rolling_7day_usage(_daily(spark, base_dir))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weekly_retention(_daily(spark, base_dir))


def weekday_category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weekday_category_profile(_daily(spark, base_dir))


def monthly_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of all seconds per month (aggregate wide, unpivot the small result)."""
    spec = DEFAULT_USAGE
    daily = _daily(spark, base_dir)
    sums = [F.coalesce(F.sum(duration_column(c)), F.lit(0).cast("bigint")).alias(c) for c in spec.categories]
    per_month = daily.groupBy(P.month_of("Date").alias("Month")).agg(*sums)
    total = None
    for c in spec.categories:
        total = F.col(c) if total is None else total + F.col(c)
    long = per_month.withColumn("_total", total).unpivot(
        ["Month", "_total"], [F.col(c) for c in spec.categories], "Category", "seconds"
    )
    share = F.when(F.col("_total") != 0, F.col("seconds").cast("double") / F.col("_total").cast("double"))
    return long.select("Month", "Category", "seconds", share.alias("share"))


def category_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, contracts using each pair of categories together (all ten pairs)."""
    spec = DEFAULT_USAGE
    wide = P.period_totals_wide(_daily(spark, base_dir))
    used = {c: F.col(duration_column(c)).isNotNull() for c in spec.categories}
    cats = list(spec.categories)
    pairs = [(a, b) for i, a in enumerate(cats) for b in cats[i + 1 :]]
    aggs = [F.count_if(used[c]).alias(f"n__{c}") for c in cats]
    aggs += [F.count_if(used[a] & used[b]).alias(f"p__{a}__{b}") for a, b in pairs]
    per_month = wide.groupBy("Month").agg(*aggs)
    entries = [
        F.struct(
            F.lit(a).alias("category_a"),
            F.lit(b).alias("category_b"),
            F.col(f"p__{a}__{b}").alias("contracts_both"),
            F.col(f"n__{a}").alias("contracts_a"),
            F.col(f"n__{b}").alias("contracts_b"),
        )
        for a, b in pairs
    ]
    return per_month.select("Month", F.explode(F.array(*entries)).alias("_p")).select("Month", "_p.*")


def daily_table_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated loads, conflicting rows, empty rows and implausible values per (Contract, Date)."""
    return G.daily_table_problems(_daily(spark, base_dir))


def daily_rows_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily rows with copies of repeated loads removed (idempotent)."""
    return _daily(spark, base_dir).distinct()


def csv_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export the stored daily table as CSV (header, NULL as empty) and read it back.

    Without a target, the export goes to a fresh folder under the shared
    work folder; the returned DataFrame is the round trip of the files.
    """
    from viewsight.session import fresh_path
    from viewsight.sources.files import read_csv, write_csv

    path = target or fresh_path(spark, "csv_export")
    write_csv(_daily(spark, base_dir), path)
    return read_csv(spark, path, tables.DAILY_USAGE_SCHEMA)



# --- Expected-result SQL (DuckDB, over views named like the tables) -------

# Row seconds of a stored daily row: sum of its non-NULL durations, NULL when all are NULL.
_ROW_SECONDS = """CASE WHEN Relax_Duration IS NULL AND Movie_Duration IS NULL AND Child_Duration IS NULL
       AND Sport_Duration IS NULL AND TV_Duration IS NULL THEN NULL
  ELSE coalesce(Relax_Duration, 0) + coalesce(Movie_Duration, 0) + coalesce(Child_Duration, 0)
     + coalesce(Sport_Duration, 0) + coalesce(TV_Duration, 0) END"""

# Stored daily rows as `daily`, then the monthly profile CTEs.
STORED_PROFILE_SQL = (
    "WITH daily AS (SELECT * FROM usage_daily)\n"
    + """, totals AS (
  SELECT strftime(Date, '%Y-%m') AS Month, Contract,
    CAST(sum(Child_Duration) AS BIGINT) AS Child_Duration,
    CAST(sum(Movie_Duration) AS BIGINT) AS Movie_Duration,
    CAST(sum(Relax_Duration) AS BIGINT) AS Relax_Duration,
    CAST(sum(Sport_Duration) AS BIGINT) AS Sport_Duration,
    CAST(sum(TV_Duration) AS BIGINT) AS TV_Duration
  FROM daily GROUP BY 1, 2
), tasted AS (
  SELECT *,
    concat_ws('-',
      CASE WHEN Child_Duration IS NOT NULL THEN 'Child' END,
      CASE WHEN Movie_Duration IS NOT NULL THEN 'Movie' END,
      CASE WHEN Relax_Duration IS NOT NULL THEN 'Relax' END,
      CASE WHEN Sport_Duration IS NOT NULL THEN 'Sport' END,
      CASE WHEN TV_Duration IS NOT NULL THEN 'TV' END) AS Taste,
    greatest(Child_Duration, Movie_Duration, Relax_Duration, Sport_Duration, TV_Duration) AS top
  FROM totals
), profile AS (
  SELECT t.Month, t.Contract, t.Child_Duration, t.Movie_Duration, t.Relax_Duration, t.Sport_Duration,
         t.TV_Duration, t.Taste, l.label AS Most_watch
  FROM tasted t
  JOIN (VALUES ('Child'), ('Movie'), ('Relax'), ('Sport'), ('TV')) AS l(label)
    ON t.top IS NULL
    OR (l.label = 'Child' AND t.Child_Duration = t.top)
    OR (l.label = 'Movie' AND t.Movie_Duration = t.top)
    OR (l.label = 'Relax' AND t.Relax_Duration = t.top)
    OR (l.label = 'Sport' AND t.Sport_Duration = t.top)
    OR (l.label = 'TV' AND t.TV_Duration = t.top)
), filled AS (
  SELECT Month, Contract, coalesce(Child_Duration, 0) AS Child_Duration,
         coalesce(Movie_Duration, 0) AS Movie_Duration, coalesce(Relax_Duration, 0) AS Relax_Duration,
         coalesce(Sport_Duration, 0) AS Sport_Duration, coalesce(TV_Duration, 0) AS TV_Duration,
         Taste, Most_watch
  FROM profile
), filled_long AS (
  SELECT Month, Contract, 'Child' AS Category, Child_Duration AS value FROM filled
  UNION ALL SELECT Month, Contract, 'Movie', Movie_Duration FROM filled
  UNION ALL SELECT Month, Contract, 'Relax', Relax_Duration FROM filled
  UNION ALL SELECT Month, Contract, 'Sport', Sport_Duration FROM filled
  UNION ALL SELECT Month, Contract, 'TV', TV_Duration FROM filled
)
"""
)

UNPIVOT_DURATIONS_SQL = """
SELECT Contract, Date, 'Relax' AS Category, Relax_Duration AS TotalDuration FROM usage_daily
UNION ALL SELECT Contract, Date, 'Movie', Movie_Duration FROM usage_daily
UNION ALL SELECT Contract, Date, 'Child', Child_Duration FROM usage_daily
UNION ALL SELECT Contract, Date, 'Sport', Sport_Duration FROM usage_daily
UNION ALL SELECT Contract, Date, 'TV', TV_Duration FROM usage_daily
"""

PIVOT_PERIOD_SQL = STORED_PROFILE_SQL + "SELECT * FROM totals"

PERIOD_CATEGORY_TOTALS_SQL = (
    STORED_PROFILE_SQL
    + """SELECT Month, Contract, 'Child' AS Category, Child_Duration AS TotalDuration FROM totals
UNION ALL SELECT Month, Contract, 'Movie', Movie_Duration FROM totals
UNION ALL SELECT Month, Contract, 'Relax', Relax_Duration FROM totals
UNION ALL SELECT Month, Contract, 'Sport', Sport_Duration FROM totals
UNION ALL SELECT Month, Contract, 'TV', TV_Duration FROM totals"""
)

CONTRACT_TASTE_SQL = STORED_PROFILE_SQL + "SELECT Month, Contract, Taste FROM tasted"

MOST_WATCH_SQL = STORED_PROFILE_SQL + "SELECT Month, Contract, Most_watch FROM profile"

MONTHLY_PROFILE_SQL = STORED_PROFILE_SQL + "SELECT * FROM profile"

ZERO_FILLED_PROFILE_SQL = STORED_PROFILE_SQL + "SELECT * FROM filled"

TOP_TASTES_SQL = (
    STORED_PROFILE_SQL
    + """SELECT Month, CAST(rank AS INTEGER) AS rank, Taste, count FROM (
  SELECT Month, Taste, count(*) AS count,
         row_number() OVER (PARTITION BY Month ORDER BY count(*) DESC, Taste COLLATE C ASC) AS rank
  FROM profile GROUP BY Month, Taste) WHERE rank <= 5"""
)

MOST_WATCH_DISTRIBUTION_SQL = (
    STORED_PROFILE_SQL + "SELECT Month, Most_watch, count(*) AS count FROM profile GROUP BY Month, Most_watch"
)

BOX_SUMMARY_SQL = (
    STORED_PROFILE_SQL
    + """, q AS (
  SELECT Month, Category,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
  FROM filled_long GROUP BY Month, Category
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.Month, f.Category, f.q1, f.q2, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       least(min(v.value) FILTER (WHERE v.value >= f.lower_fence), f.q1) AS whisker_low,
       greatest(max(v.value) FILTER (WHERE v.value <= f.upper_fence), f.q3) AS whisker_high,
       count(*) FILTER (WHERE v.value < f.lower_fence OR v.value > f.upper_fence) AS outliers
FROM f JOIN filled_long v USING (Month, Category)
GROUP BY f.Month, f.Category, f.q1, f.q2, f.q3, f.iqr, f.lower_fence, f.upper_fence"""
)

BOX_OUTLIERS_SQL = (
    STORED_PROFILE_SQL
    + """, q AS (
  SELECT Month, Category, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM filled_long GROUP BY Month, Category
)
SELECT v.Month, v.Contract, v.Category, v.value
FROM filled_long v JOIN q USING (Month, Category)
WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)"""
)

# RFM for March 2022 (31 days).
RFM_MARCH_SQL = f"""
WITH m AS (
  SELECT Contract, max(Date) AS last_date, count(DISTINCT Date) AS Frequency,
         CAST(sum({_ROW_SECONDS}) AS BIGINT) AS Monetary
  FROM usage_daily WHERE Date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
  GROUP BY Contract
), s AS (
  SELECT Contract, CAST(DATE '2022-03-31' - last_date AS INTEGER) AS Recency, CAST(Frequency AS INTEGER) AS Frequency,
         Monetary
  FROM m
), sc AS (
  SELECT *,
    CASE WHEN Recency <= 5 THEN 3 WHEN Recency <= 14 THEN 2 ELSE 1 END AS R_Score,
    CASE WHEN Frequency >= 15 THEN 3 WHEN Frequency >= 6 THEN 2 ELSE 1 END AS F_Score,
    CASE WHEN Monetary >= 1607040 THEN 3 WHEN Monetary >= 803520 THEN 2 ELSE 1 END AS M_Score
  FROM s
), rfm AS (
  SELECT Contract, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
    concat_ws(',', R_Score, F_Score, M_Score) AS RFM_CELL,
    printf('%.2f', (R_Score + F_Score + M_Score) / 3.0) AS RFM_SCORE,
    CASE WHEN R_Score + F_Score + M_Score >= 6 THEN 'High'
         WHEN R_Score + F_Score + M_Score = 5 THEN 'Mid' ELSE 'Low' END AS Segment
  FROM sc
)
"""

RFM_SEGMENTS_SQL = RFM_MARCH_SQL + "SELECT * FROM rfm"
RECENCY_SCORE_SQL = RFM_MARCH_SQL + "SELECT Contract, Recency, R_Score FROM rfm"
FREQUENCY_SCORE_SQL = RFM_MARCH_SQL + "SELECT Contract, Frequency, F_Score FROM rfm"
MONETARY_SCORE_SQL = RFM_MARCH_SQL + "SELECT Contract, Monetary, M_Score FROM rfm"
SEGMENT_SCORE_MEANS_SQL = (
    RFM_MARCH_SQL
    + """SELECT Segment, avg(R_Score) AS mean_r_score, avg(F_Score) AS mean_f_score,
       avg(M_Score) AS mean_m_score FROM rfm GROUP BY Segment"""
)
SEGMENT_DISTRIBUTION_SQL = RFM_MARCH_SQL + 'SELECT Segment, count(*) AS "Number of Customers" FROM rfm GROUP BY Segment'

RFM_CELL_DISTRIBUTION_SQL = (
    RFM_MARCH_SQL + "SELECT RFM_CELL, any_value(Segment) AS Segment, count(*) AS contracts FROM rfm GROUP BY RFM_CELL"
)
TASTE_BY_SEGMENT_SQL = (
    RFM_MARCH_SQL
    + """, taste AS (
  SELECT Contract, concat_ws('-',
      CASE WHEN count(Child_Duration) > 0 THEN 'Child' END,
      CASE WHEN count(Movie_Duration) > 0 THEN 'Movie' END,
      CASE WHEN count(Relax_Duration) > 0 THEN 'Relax' END,
      CASE WHEN count(Sport_Duration) > 0 THEN 'Sport' END,
      CASE WHEN count(TV_Duration) > 0 THEN 'TV' END) AS Taste
  FROM usage_daily WHERE Date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31' GROUP BY Contract
)
SELECT Segment, Taste, count(*) AS contracts FROM rfm JOIN taste USING (Contract) GROUP BY Segment, Taste"""
)

CONTRACT_TOTALS_SQL = f"""
SELECT strftime(Date, '%Y-%m') AS Month, Contract, CAST(sum({_ROW_SECONDS}) AS BIGINT) AS Monetary
FROM usage_daily GROUP BY 1, 2
"""

RFM_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT strftime(Date, '%Y-%m') AS Month, Contract, max(Date) AS last_date,
         count(DISTINCT Date) AS Frequency, CAST(sum({_ROW_SECONDS}) AS BIGINT) AS Monetary
  FROM usage_daily GROUP BY 1, 2
), s AS (
  SELECT Month, Contract, CAST(last_day(last_date) - last_date AS INTEGER) AS Recency,
         CAST(Frequency AS INTEGER) AS Frequency, Monetary, day(last_day(last_date)) AS N
  FROM m
), sc AS (
  SELECT *,
    CASE WHEN Recency <= 5 THEN 3 WHEN Recency <= 14 THEN 2 ELSE 1 END AS R_Score,
    CASE WHEN Frequency >= 15 THEN 3 WHEN Frequency >= 6 THEN 2 ELSE 1 END AS F_Score,
    CASE WHEN Monetary * 10 >= 6 * N * 86400 THEN 3 WHEN Monetary * 10 >= 3 * N * 86400 THEN 2 ELSE 1 END AS M_Score
  FROM s
)
SELECT Month, Contract, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
  concat_ws(',', R_Score, F_Score, M_Score) AS RFM_CELL,
  printf('%.2f', (R_Score + F_Score + M_Score) / 3.0) AS RFM_SCORE,
  CASE WHEN R_Score + F_Score + M_Score >= 6 THEN 'High'
       WHEN R_Score + F_Score + M_Score = 5 THEN 'Mid' ELSE 'Low' END AS Segment
FROM sc
"""

LATEST_ACTIVE_DAY_SQL = """
SELECT * FROM usage_daily u
WHERE Date = (SELECT max(Date) FROM usage_daily v WHERE v.Contract = u.Contract)
"""

ACTIVE_DAY_COUNTS_SQL = """
SELECT Contract, count(*) AS daily_rows, count(DISTINCT Date) AS active_days,
       min(Date) AS first_date, max(Date) AS last_date
FROM usage_daily GROUP BY Contract
"""

DAILY_ACTIVE_CONTRACTS_SQL = f"""
SELECT Date, count(DISTINCT Contract) AS contracts, count(*) AS stored_rows,
       CAST(sum({_ROW_SECONDS}) AS BIGINT) AS seconds
FROM usage_daily GROUP BY Date
"""

NEW_CONTRACTS_PER_DAY_SQL = """
SELECT Date, count(*) AS new_contracts,
       CAST(sum(count(*)) OVER (ORDER BY Date) AS BIGINT) AS cumulative_contracts
FROM (SELECT Contract, min(Date) AS Date FROM usage_daily GROUP BY Contract) GROUP BY Date
"""

USAGE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT Contract, Date FROM usage_daily),
i AS (SELECT Contract, Date, Date - CAST(row_number() OVER (PARTITION BY Contract ORDER BY Date) AS INTEGER) AS g FROM d),
r AS (SELECT Contract, count(*) AS len, min(Date) AS start FROM i GROUP BY Contract, g)
SELECT Contract, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_max(start, len * 100000 - (start - DATE '1970-01-01')) AS streak_start,
       CAST(sum(len) AS INTEGER) AS active_days
FROM r GROUP BY Contract
"""

ROLLING_7DAY_USAGE_SQL = f"""
WITH d AS (
  SELECT Contract, Date, CAST(coalesce(sum({_ROW_SECONDS}), 0) AS BIGINT) AS seconds_day
  FROM usage_daily GROUP BY Contract, Date
)
SELECT a.Contract, a.Date, a.seconds_day, CAST(sum(b.seconds_day) AS BIGINT) AS seconds_7d,
       CAST(count(*) AS INTEGER) AS active_days_7d
FROM d a JOIN d b ON a.Contract = b.Contract AND b.Date BETWEEN a.Date - 6 AND a.Date
GROUP BY a.Contract, a.Date, a.seconds_day
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT Contract, date_trunc('week', Date)::DATE AS week FROM usage_daily),
c AS (SELECT Contract, week, min(week) OVER (PARTITION BY Contract) AS cohort_week FROM w),
k AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_contracts
      FROM c GROUP BY 1, 2)
SELECT cohort_week, week_offset, active_contracts,
       max(active_contracts) FILTER (WHERE week_offset = 0) OVER (PARTITION BY cohort_week) AS cohort_size
FROM k
"""

WEEKDAY_CATEGORY_PROFILE_SQL = """
WITH l AS (
  SELECT isodow(Date) AS weekday, 'Relax' AS Category, Relax_Duration AS v FROM usage_daily
  UNION ALL SELECT isodow(Date), 'Movie', Movie_Duration FROM usage_daily
  UNION ALL SELECT isodow(Date), 'Child', Child_Duration FROM usage_daily
  UNION ALL SELECT isodow(Date), 'Sport', Sport_Duration FROM usage_daily
  UNION ALL SELECT isodow(Date), 'TV', TV_Duration FROM usage_daily
)
SELECT CAST(weekday AS INTEGER) AS weekday, Category, CAST(coalesce(sum(v), 0) AS BIGINT) AS seconds,
       count(v) AS cells
FROM l GROUP BY 1, 2
"""

MONTHLY_CATEGORY_SHARE_SQL = """
WITH l AS (
  SELECT strftime(Date, '%Y-%m') AS Month, 'Relax' AS Category, Relax_Duration AS v FROM usage_daily
  UNION ALL SELECT strftime(Date, '%Y-%m'), 'Movie', Movie_Duration FROM usage_daily
  UNION ALL SELECT strftime(Date, '%Y-%m'), 'Child', Child_Duration FROM usage_daily
  UNION ALL SELECT strftime(Date, '%Y-%m'), 'Sport', Sport_Duration FROM usage_daily
  UNION ALL SELECT strftime(Date, '%Y-%m'), 'TV', TV_Duration FROM usage_daily
), s AS (SELECT Month, Category, CAST(coalesce(sum(v), 0) AS BIGINT) AS seconds FROM l GROUP BY 1, 2)
SELECT Month, Category, seconds,
       CASE WHEN sum(seconds) OVER (PARTITION BY Month) <> 0
            THEN seconds / sum(seconds) OVER (PARTITION BY Month) END AS share
FROM s
"""

CATEGORY_PAIR_AFFINITY_SQL = (
    STORED_PROFILE_SQL
    + """, l AS (
  SELECT Month, Contract, 'Child' AS c, Child_Duration IS NOT NULL AS u FROM totals
  UNION ALL SELECT Month, Contract, 'Movie', Movie_Duration IS NOT NULL FROM totals
  UNION ALL SELECT Month, Contract, 'Relax', Relax_Duration IS NOT NULL FROM totals
  UNION ALL SELECT Month, Contract, 'Sport', Sport_Duration IS NOT NULL FROM totals
  UNION ALL SELECT Month, Contract, 'TV', TV_Duration IS NOT NULL FROM totals
)
SELECT a.Month, a.c AS category_a, b.c AS category_b,
       count(*) FILTER (WHERE a.u AND b.u) AS contracts_both,
       count(*) FILTER (WHERE a.u) AS contracts_a,
       count(*) FILTER (WHERE b.u) AS contracts_b
FROM l a JOIN l b ON a.Month = b.Month AND a.Contract = b.Contract AND a.c < b.c
GROUP BY 1, 2, 3"""
)

DAILY_TABLE_VALIDATION_SQL = """
WITH c AS (
  SELECT Contract, Date, Relax_Duration, Movie_Duration, Child_Duration, Sport_Duration, TV_Duration,
         count(*) AS n
  FROM usage_daily GROUP BY ALL
), k AS (
  SELECT Contract, Date,
    sum(n) FILTER (WHERE n >= 2) AS repeated_row,
    CASE WHEN count(*) >= 2 THEN sum(n) END AS conflicting_rows,
    sum(n) FILTER (WHERE Relax_Duration IS NULL AND Movie_Duration IS NULL AND Child_Duration IS NULL
                   AND Sport_Duration IS NULL AND TV_Duration IS NULL) AS all_null,
    sum(n) FILTER (WHERE Relax_Duration < 0 OR Relax_Duration > 86400 OR Movie_Duration < 0
                   OR Movie_Duration > 86400 OR Child_Duration < 0 OR Child_Duration > 86400
                   OR Sport_Duration < 0 OR Sport_Duration > 86400 OR TV_Duration < 0
                   OR TV_Duration > 86400) AS out_of_range
  FROM c GROUP BY Contract, Date
)
SELECT Contract, Date, problem, CAST(rows AS BIGINT) AS rows FROM (
  SELECT Contract, Date, 'repeated_row' AS problem, repeated_row AS rows FROM k
  UNION ALL SELECT Contract, Date, 'conflicting_rows', conflicting_rows FROM k
  UNION ALL SELECT Contract, Date, 'all_null', all_null FROM k
  UNION ALL SELECT Contract, Date, 'out_of_range', out_of_range FROM k
) WHERE rows > 0
"""

DAILY_ROWS_DEDUP_SQL = "SELECT DISTINCT * FROM usage_daily"

# The CSV export read back equals the stored table.
CSV_EXPORT_SQL = "SELECT * FROM usage_daily"

TERTILE_RFM_SCORES_SQL = (
    RFM_MARCH_SQL
    + """, t AS (
  SELECT Contract, count(*) OVER () AS n,
         rank() OVER (ORDER BY Recency DESC) - 1 AS br,
         rank() OVER (ORDER BY Frequency ASC) - 1 AS bf,
         rank() OVER (ORDER BY coalesce(Monetary, 0) ASC) - 1 AS bm
  FROM rfm
), ts AS (
  SELECT Contract, CAST(1 + floor(3 * br / n) AS INTEGER) AS R_Score,
         CAST(1 + floor(3 * bf / n) AS INTEGER) AS F_Score, CAST(1 + floor(3 * bm / n) AS INTEGER) AS M_Score
  FROM t
)
SELECT *, CASE WHEN R_Score + F_Score + M_Score >= 6 THEN 'High'
               WHEN R_Score + F_Score + M_Score = 5 THEN 'Mid' ELSE 'Low' END AS Segment
FROM ts"""
)
