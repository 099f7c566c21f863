"""Jobs over the live message feed.

Streaming jobs read the feed table as a stream, process everything that is
available, and return the table their sink maintains. Each call works in a
fresh folder under the shared work folder, with its own checkpoint; the
`run_*` functions of `viewsight.streaming.feed` take explicit locations for
long-running deployments that restart from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.operators import corrections, paths
from viewsight.operators import profile as P
from viewsight.operators import rfm as R
from viewsight.operators.sessions import sessions
from viewsight.plans.raw_log import PROFILE_FROM_DAILY_SQL
from viewsight.session import fresh_path, materialize
from viewsight.sources import files, tables
from viewsight.spec import DEFAULT_USAGE
from viewsight.streaming import by_date as B
from viewsight.streaming import feed as S
from viewsight.streaming import messages as M


def feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed table as a stream."""
    # The pattern matches the table whether it is one file or a folder of part files.
    return S.read_feed_stream(spark, f"{base_dir}/log_feed.parque[t]")


def _ingest(spark: SparkSession, base_dir: str) -> str:
    work = fresh_path(spark, "feed_ingest")
    S.run_ingest(feed_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def _upsert(spark: SparkSession, stream: DataFrame, name: str, keys: list[str], schema) -> DataFrame:
    work = fresh_path(spark, name)
    table = S.run_upsert(stream, f"{work}/table", keys, f"{work}/checkpoint")
    return table.current(spark, schema)


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feed messages (redeliveries included) appended continuously to a table."""
    return S.ingested(spark, _ingest(spark, base_dir)).select(*S.INGEST_COLUMNS)


def feed_rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages that cannot be used, with the first reason."""
    parsed = M.parse(tables.log_feed(spark, base_dir))
    return parsed.filter(F.col("reason").isNotNull()).select("seq", "reason")


def feed_dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct payload: first seq, number of deliveries, last arrival."""
    work = fresh_path(spark, "feed_dedup")
    S.run_redeliveries(feed_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return S.redeliveries(spark, f"{work}/out")


def feed_late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid first deliveries that arrived too late to count, per event day."""
    first = M.first_deliveries(M.valid(M.parse(tables.log_feed(spark, base_dir))))
    late = first.filter(F.col("is_late"))
    return late.groupBy(F.col("event_date")).agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max(M.delay_seconds(F.col("ingest_ts"), F.col("event_time"))).alias("max_delay_seconds"),
    )


def _by_date(spark: SparkSession, base_dir: str, build, schema: str, days_before: int = 0) -> DataFrame:
    work = fresh_path(spark, build.__name__)
    B.run_by_date(feed_stream(spark, base_dir), work, f"{work}/checkpoint", build, days_before)
    return B.read_by_date(spark, work, schema)


def feed_hourly_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and seconds per event hour and category, updated continuously."""
    return _by_date(spark, base_dir, B.hourly_category, B.HOURLY_CATEGORY).drop("event_date")


def feed_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily usage table maintained from the feed (late messages cut off)."""
    return S.bounded_daily(_by_date(spark, base_dir, B.daily_sums, B.DAILY_SUMS))


def feed_contract_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running seconds, active days and messages per contract and category."""
    totals = B.contract_totals(_by_date(spark, base_dir, B.contract_days, B.CONTRACT_DAYS))
    return totals.select("Contract", "Category", "seconds", "active_days", "messages")


def feed_peak_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The peak of simultaneous viewing of each date, and what was watched then, updated continuously."""
    peaks = _by_date(spark, base_dir, B.peak_streams, B.PEAK_STREAMS, days_before=1)
    return peaks.select(F.col("event_date").alias("Date"), *peaks.drop("event_date").columns)


def feed_latest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: latest event time, its app and the number of first deliveries."""
    work = fresh_path(spark, "feed_latest")
    S.run_activity(feed_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return S.latest_activity(spark, f"{work}/out")


def feed_approx_distinct_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct contracts per event hour, updated continuously."""
    return _upsert(
        spark,
        S.hourly_distinct_stream(feed_stream(spark, base_dir)),
        "feed_distinct",
        ["window_start"],
        S.HOURLY_DISTINCT_SCHEMA,
    )


def feed_monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly profile (totals, taste, favourite) of the daily usage maintained from the feed."""
    return P.monthly_profile(feed_daily_usage(spark, base_dir))


def feed_segments(spark: SparkSession, base_dir: str, month: str = "2022-05") -> DataFrame:
    """RFM scores and segment per contract for a month of the feed-maintained daily usage."""
    return R.rfm_for_month(feed_daily_usage(spark, base_dir), month)


def feed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing sessions (gap over 30 minutes splits) per contract from the ingested feed."""
    rows = S.ingested(spark, _ingest(spark, base_dir))
    on_time = rows.filter(~M.late(F.col("ingest_ts"), F.col("event_time")))
    first = on_time.dropDuplicates(["payload_id"])
    return sessions(first, "Contract", "event_time", "TotalDuration").select(
        "Contract", "session_start", "session_end", "messages", "seconds"
    )


def _viewings(spark: SparkSession, base_dir: str) -> DataFrame:
    """First deliveries of valid messages for mapped apps, late ones too."""
    first = M.first_deliveries(M.valid(M.parse(tables.log_feed(spark, base_dir))))
    return first.filter(F.col("Category") != DEFAULT_USAGE.unmapped_label)


def viewing_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each app follows another within a viewing session, and where sessions start and end."""
    return paths.viewing_paths(_viewings(spark, base_dir).filter(~F.col("is_late")))


def feed_late_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subscribers' days that late messages change, after the corrected daily table was stored as a whole."""
    days = materialize(corrections.live_and_corrected(_viewings(spark, base_dir)), "corrected-days")
    corrected = days.filter(F.col("corrected").isNotNull()).select("Contract", "Date", "corrected.*")
    files.replace_table(corrected, fresh_path(spark, "feed_daily_corrected"))
    return corrections.corrections(days)


# --- Expected-result SQL (DuckDB, over views named like the tables) -------

# Parsed feed messages with the first failing test (`reason`), lateness and category.
PARSED_FEED_SQL = r"""
WITH j AS (
  SELECT seq, ingest_ts, payload, TRY_CAST(payload AS JSON) AS doc FROM log_feed
), o AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object FROM j
), f AS (
  SELECT seq, ingest_ts, payload, is_object,
    CASE WHEN is_object THEN json_type(doc, '$._source') = 'OBJECT' ELSE false END AS has_source,
    CASE WHEN is_object THEN json_extract_string(doc, '$."@timestamp"') END AS stamp,
    CASE WHEN is_object THEN json_extract_string(doc, '$._source.Contract') END AS Contract,
    CASE WHEN is_object THEN json_extract_string(doc, '$._source.Mac') END AS Mac,
    CASE WHEN is_object THEN json_extract_string(doc, '$._source.AppName') END AS AppName,
    CASE WHEN is_object THEN json_extract_string(doc, '$._source.TotalDuration') END AS TotalDuration
  FROM o
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN CAST(try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(trim(TotalDuration), '[+-]?[0-9]+')
         THEN try_cast(trim(TotalDuration) AS BIGINT) END AS Duration
  FROM f
), parsed AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN NOT coalesce(has_source, false) THEN 'no_source'
         WHEN event_time IS NULL THEN 'bad_timestamp'
         WHEN Contract IS NULL OR Contract = '' OR contains(Contract, 'None')
              OR contains(Contract, 'NULL') OR lower(trim(Contract)) = 'nan' THEN 'bad_contract'
         WHEN AppName IS NULL OR AppName = '' OR contains(AppName, 'None')
              OR contains(AppName, 'NULL') OR lower(trim(AppName)) = 'nan' THEN 'bad_app'
         WHEN TotalDuration IS NULL OR TotalDuration = '' OR contains(TotalDuration, 'None')
              OR contains(TotalDuration, 'NULL') OR lower(trim(TotalDuration)) = 'nan'
              OR Duration IS NULL THEN 'bad_duration'
    END AS reason,
    ingest_ts > event_time + INTERVAL 24 HOUR AS is_late,
    CAST(event_time AS DATE) AS event_date,
    CASE WHEN AppName IN ('CHANNEL', 'KPLUS') THEN 'TV'
         WHEN AppName IN ('VOD', 'FIMS', 'BHD') THEN 'Movie'
         WHEN AppName = 'RELAX' THEN 'Relax'
         WHEN AppName = 'CHILD' THEN 'Child'
         WHEN AppName = 'SPORT' THEN 'Sport'
         ELSE 'Error' END AS Category
  FROM t
), first_valid AS (
  SELECT * FROM parsed p
  WHERE reason IS NULL AND seq = (SELECT min(seq) FROM parsed q WHERE q.payload = p.payload)
), counted AS (
  SELECT * FROM first_valid WHERE NOT is_late AND Category <> 'Error'
)
"""

FEED_REJECTED_MESSAGES_SQL = PARSED_FEED_SQL + "SELECT seq, reason FROM parsed WHERE reason IS NOT NULL"

FEED_INGEST_SQL = (
    PARSED_FEED_SQL
    + """SELECT seq, ingest_ts, event_time, Contract, Mac, AppName, Duration AS TotalDuration
FROM parsed WHERE reason IS NULL"""
)

FEED_DEDUP_REDELIVERIES_SQL = """
SELECT min(seq) AS seq, count(*) AS deliveries, max(ingest_ts) AS last_ingest_ts
FROM log_feed GROUP BY payload, CASE WHEN payload IS NULL THEN seq END
"""

FEED_LATE_MESSAGES_SQL = (
    PARSED_FEED_SQL
    + """SELECT event_date, count(*) AS late_messages,
       max((epoch_us(ingest_ts) - epoch_us(event_time)) // 1000000) AS max_delay_seconds
FROM first_valid WHERE is_late GROUP BY event_date"""
)

FEED_HOURLY_CATEGORY_SQL = (
    PARSED_FEED_SQL
    + """SELECT date_trunc('hour', event_time) AS window_start, Category, count(*) AS messages,
       CAST(sum(Duration) AS BIGINT) AS seconds
FROM counted GROUP BY 1, 2"""
)

FEED_DAILY_USAGE_SQL = (
    PARSED_FEED_SQL
    + """, cells AS (
  SELECT Contract, event_date AS Date, Category, sum(Duration) AS s FROM counted GROUP BY 1, 2, 3
)
SELECT Contract, Date,
  CAST(max(s) FILTER (WHERE Category = 'Relax') AS BIGINT) AS Relax_Duration,
  CAST(max(s) FILTER (WHERE Category = 'Movie') AS BIGINT) AS Movie_Duration,
  CAST(max(s) FILTER (WHERE Category = 'Child') AS BIGINT) AS Child_Duration,
  CAST(max(s) FILTER (WHERE Category = 'Sport') AS BIGINT) AS Sport_Duration,
  CAST(max(s) FILTER (WHERE Category = 'TV') AS BIGINT) AS TV_Duration
FROM cells WHERE s BETWEEN 0 AND 86400 GROUP BY Contract, Date"""
)

FEED_CONTRACT_TOTALS_SQL = (
    PARSED_FEED_SQL
    + """SELECT Contract, Category, CAST(sum(Duration) AS BIGINT) AS seconds,
       count(DISTINCT event_date) AS active_days, count(*) AS messages
FROM counted GROUP BY Contract, Category"""
)

# Counts the open viewings at every single second.
FEED_PEAK_STREAMS_SQL = (
    PARSED_FEED_SQL
    + """, seconds AS (
  SELECT unnest(range(CAST(epoch(event_time) AS BIGINT) - Duration, CAST(epoch(event_time) AS BIGINT))) AS t, Category
  FROM counted WHERE Duration BETWEEN 1 AND 86400
), together AS (
  SELECT t, count(*) AS streams, count(*) FILTER (WHERE Category = 'Child') AS Child,
    count(*) FILTER (WHERE Category = 'Movie') AS Movie, count(*) FILTER (WHERE Category = 'Relax') AS Relax,
    count(*) FILTER (WHERE Category = 'Sport') AS Sport, count(*) FILTER (WHERE Category = 'TV') AS TV
  FROM seconds GROUP BY t
)
SELECT DATE '1970-01-01' + CAST(t // 86400 AS INTEGER) AS Date, to_timestamp(t) AS peak_time, streams, Child, Movie, Relax, Sport, TV
FROM together QUALIFY row_number() OVER (PARTITION BY t // 86400 ORDER BY streams DESC, t) = 1"""
)

FEED_LATEST_ACTIVITY_SQL = (
    PARSED_FEED_SQL
    + """SELECT Contract, max(event_time) AS last_event_time,
       arg_max(AppName, [epoch_us(event_time), seq]) AS last_app, count(*) AS messages
FROM first_valid GROUP BY Contract"""
)

FEED_SESSIONS_SQL = (
    PARSED_FEED_SQL
    + """, ordered AS (
  SELECT Contract, event_time, Duration,
         lag(event_time) OVER (PARTITION BY Contract ORDER BY event_time) AS prev
  FROM first_valid WHERE NOT is_late
), flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY Contract ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
)
SELECT Contract, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       CAST(sum(Duration) AS BIGINT) AS seconds
FROM flagged GROUP BY Contract, sid"""
)

FEED_MONTHLY_PROFILE_SQL = (
    PARSED_FEED_SQL
    + """, feed_cells AS (
  SELECT Contract, event_date AS Date, Category, sum(Duration) AS s FROM counted GROUP BY 1, 2, 3
), daily AS (
  SELECT Contract, Date,
    max(s) FILTER (WHERE Category = 'Relax') AS Relax_Duration,
    max(s) FILTER (WHERE Category = 'Movie') AS Movie_Duration,
    max(s) FILTER (WHERE Category = 'Child') AS Child_Duration,
    max(s) FILTER (WHERE Category = 'Sport') AS Sport_Duration,
    max(s) FILTER (WHERE Category = 'TV') AS TV_Duration
  FROM feed_cells WHERE s BETWEEN 0 AND 86400 GROUP BY Contract, Date
)"""
    + PROFILE_FROM_DAILY_SQL
    + "SELECT * FROM profile"
)

FEED_SEGMENTS_SQL = (
    PARSED_FEED_SQL
    + """, feed_cells AS (
  SELECT Contract, event_date AS Date, Category, sum(Duration) AS s FROM counted GROUP BY 1, 2, 3
), daily AS (
  SELECT Contract, Date,
    max(s) FILTER (WHERE Category = 'Relax') AS Relax_Duration,
    max(s) FILTER (WHERE Category = 'Movie') AS Movie_Duration,
    max(s) FILTER (WHERE Category = 'Child') AS Child_Duration,
    max(s) FILTER (WHERE Category = 'Sport') AS Sport_Duration,
    max(s) FILTER (WHERE Category = 'TV') AS TV_Duration
  FROM feed_cells WHERE s BETWEEN 0 AND 86400 GROUP BY Contract, Date
), m AS (
  SELECT Contract, max(Date) AS last_date, count(DISTINCT Date) AS Frequency,
    CAST(sum(CASE WHEN Relax_Duration IS NULL AND Movie_Duration IS NULL AND Child_Duration IS NULL
                       AND Sport_Duration IS NULL AND TV_Duration IS NULL THEN NULL
                  ELSE coalesce(Relax_Duration, 0) + coalesce(Movie_Duration, 0) + coalesce(Child_Duration, 0)
                     + coalesce(Sport_Duration, 0) + coalesce(TV_Duration, 0) END) AS BIGINT) AS Monetary
  FROM daily WHERE Date BETWEEN DATE '2022-05-01' AND DATE '2022-05-31' GROUP BY Contract
), sc AS (
  SELECT Contract, CAST(DATE '2022-05-31' - last_date AS INTEGER) AS Recency, CAST(Frequency AS INTEGER) AS Frequency,
    Monetary,
    CASE WHEN DATE '2022-05-31' - last_date <= 5 THEN 3 WHEN DATE '2022-05-31' - last_date <= 14 THEN 2 ELSE 1 END
      AS R_Score,
    CASE WHEN Frequency >= 15 THEN 3 WHEN Frequency >= 6 THEN 2 ELSE 1 END AS F_Score,
    CASE WHEN Monetary >= 1607040 THEN 3 WHEN Monetary >= 803520 THEN 2 ELSE 1 END AS M_Score
  FROM m
)
SELECT Contract, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
  concat_ws(',', R_Score, F_Score, M_Score) AS RFM_CELL,
  printf('%.2f', (R_Score + F_Score + M_Score) / 3.0) AS RFM_SCORE,
  CASE WHEN R_Score + F_Score + M_Score >= 6 THEN 'High'
       WHEN R_Score + F_Score + M_Score = 5 THEN 'Mid' ELSE 'Low' END AS Segment
FROM sc"""
)

VIEWING_PATHS_SQL = (
    PARSED_FEED_SQL
    + """, gaps AS (
  SELECT Contract, event_time, seq, AppName,
    coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens,
    coalesce(lead(event_time) OVER w - event_time > INTERVAL 30 MINUTE, true) AS closes, lag(AppName) OVER w AS before
  FROM counted WINDOW w AS (PARTITION BY Contract ORDER BY event_time, seq)
), steps AS (
  SELECT Contract, CASE WHEN opens THEN 'start' ELSE before END AS from_app, AppName AS to_app FROM gaps
  UNION ALL SELECT Contract, AppName, 'end' FROM gaps WHERE closes
)
SELECT from_app, to_app, count(*) AS times, count(DISTINCT Contract) AS contracts,
  count(*) / sum(count(*)) OVER (PARTITION BY from_app) AS share
FROM steps GROUP BY from_app, to_app"""
)

FEED_LATE_CORRECTIONS_SQL = (
    PARSED_FEED_SQL
    + """, sums AS (
  SELECT late, Contract, event_date AS Date, Category, sum(Duration) AS s
  FROM first_valid, (VALUES (false), (true)) v(late) WHERE Category <> 'Error' AND (late OR NOT is_late) GROUP BY ALL
), daily AS (
  SELECT late, Contract, Date, struct_pack(
    Relax_Duration := CAST(max(s) FILTER (Category = 'Relax') AS BIGINT), Movie_Duration := CAST(max(s) FILTER (Category = 'Movie') AS BIGINT),
    Child_Duration := CAST(max(s) FILTER (Category = 'Child') AS BIGINT), Sport_Duration := CAST(max(s) FILTER (Category = 'Sport') AS BIGINT),
    TV_Duration := CAST(max(s) FILTER (Category = 'TV') AS BIGINT)) AS cells
  FROM sums WHERE s BETWEEN 0 AND 86400 GROUP BY ALL
)
SELECT coalesce(a.Contract, b.Contract) AS Contract, coalesce(a.Date, b.Date) AS Date,
  CASE WHEN a.cells IS NULL THEN 'added' WHEN b.cells IS NULL THEN 'removed' ELSE 'changed' END AS change, unnest(b.cells)
FROM (SELECT * FROM daily WHERE NOT late) a FULL JOIN (SELECT * FROM daily WHERE late) b ON a.Contract = b.Contract AND a.Date = b.Date
WHERE a.cells IS DISTINCT FROM b.cells"""
)
