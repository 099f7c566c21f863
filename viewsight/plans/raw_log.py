"""Jobs over the raw view log: validation reports and the daily usage load.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame. The `*_SQL` constants state the same results in DuckDB SQL
over views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.functions.validation import exact_sum
from viewsight.operators import daily as D
from viewsight.operators import profile as P
from viewsight.operators import quality as Q
from viewsight.operators import sketches as S
from viewsight.sources import tables


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.view_log(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str, keep_mac: bool = False) -> DataFrame:
    return Q.clean_records(_log(spark, base_dir), keep_mac=keep_mac)


def flatten_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record with its `_source` fields lifted out, text unchanged."""
    return Q.flatten_envelope(_log(spark, base_dir))


def date_from_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each daily file's day (NULL when the name is not a valid yyyyMMdd.json) and record count."""
    return Q.file_dates(_log(spark, base_dir))


def clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records, dated from their file, with the duration parsed to an integer."""
    return _clean(spark, base_dir)


def missing_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records with their raw text and the first failing test."""
    return Q.rejected_records(_log(spark, base_dir))


def count_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per reason."""
    return Q.count_rejections(_log(spark, base_dir))


def map_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records with their content category ('Error' for unmapped apps)."""
    return D.with_category(_clean(spark, base_dir))


def unmapped_app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid app names that map to no category, with rows, contracts and seconds."""
    rows = D.with_category(_clean(spark, base_dir)).filter(F.col("Category") == F.lit("Error"))
    return rows.groupBy("AppName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("Contract").alias("contracts"),
        exact_sum("TotalDuration").alias("seconds"),
    )


def daily_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per contract, day and category before the plausibility bound."""
    return D.category_totals(_clean(spark, base_dir))


def daily_usage_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily category totals that pass the bound of one day (0..86,400)."""
    return D.bounded_totals(D.category_totals(_clean(spark, base_dir)))


def cells_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily category totals the bound removes, with the side they fail on."""
    return D.out_of_range_totals(D.category_totals(_clean(spark, base_dir)))


def duplicate_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records exported more than once, with their number of copies."""
    return Q.duplicate_records(_log(spark, base_dir))


def daily_usage_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily usage table rebuilt from the raw log."""
    return D.daily_wide(_clean(spark, base_dir))


def log_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily file: records, rejected, unmapped, cells and how the cells fare against the bound.

    Two chained aggregations and no join: records are first combined per
    (file, contract, category) cell, then the cells per file.
    """
    v = Q.validate(_log(spark, base_dir))
    category = D.category_of_column()
    is_valid = F.col("reason").isNull()
    is_cell = is_valid & (category != F.lit("Error"))
    cells = v.groupBy(
        "file_name",
        F.when(is_cell, F.col("Contract")).alias("c_contract"),
        F.when(is_cell, category).alias("c_category"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~is_valid).alias("rejected"),
        F.count_if(is_valid & (category == F.lit("Error"))).alias("unmapped"),
        F.max(is_cell).alias("is_cell"),
        exact_sum(F.when(is_cell, F.col("Duration"))).alias("seconds"),
    )
    s = F.col("seconds")
    cell = F.col("is_cell")
    kept = cell & F.coalesce(D.in_bound(s), F.lit(False))
    return cells.groupBy("file_name").agg(
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        F.sum("unmapped").alias("unmapped"),
        F.count_if(cell).alias("cells"),
        F.count_if(cell & (s < 0)).alias("cells_negative"),
        F.count_if(cell & ~kept & ~(s < 0)).alias("cells_over_day"),
        F.count_if(kept).alias("cells_kept"),
    )


def log_to_monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly profile of every contract straight from the raw log."""
    return P.monthly_profile(D.daily_wide(_clean(spark, base_dir)))


def app_usage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume per mapped app: category, records, contracts, seconds and active days."""
    rows = D.mapped(_clean(spark, base_dir))
    return rows.groupBy("AppName").agg(
        F.first("Category").alias("Category"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("Contract").alias("contracts"),
        exact_sum("TotalDuration").alias("seconds"),
        F.size(F.collect_set("Date")).cast("bigint").alias("active_days"),
    )


def app_catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid app name checked against the app catalog.

    The catalog is a fixed, small lookup table, so it is broadcast.
    """
    apps = _clean(spark, base_dir).groupBy("AppName").agg(F.count(F.lit(1)).alias("rows"))
    catalog = tables.app_catalog(spark, base_dir).select("app_name", "category", "is_mapped")
    joined = apps.join(F.broadcast(catalog), apps["AppName"] == catalog["app_name"], "left")
    return joined.select(
        "AppName",
        "rows",
        F.col("app_name").isNotNull().alias("in_catalog"),
        F.when(F.col("is_mapped"), F.col("category")).alias("category"),
    )


def devices_per_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct set-top boxes, records and records without a box per contract."""
    rows = _clean(spark, base_dir, keep_mac=True)
    return rows.groupBy("Contract").agg(
        F.countDistinct("Mac").alias("devices"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("Mac").isNull()).alias("records_without_device"),
    )


def contract_key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract texts that differ from their canonical form (NFKC, trimmed, upper case)."""
    return S.contract_key_variants(_clean(spark, base_dir))


def approx_distinct_contracts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct contracts per day of valid records."""
    return S.approx_distinct_per_group(_clean(spark, base_dir), ["Date"], "Contract", "approx_contracts")


def approx_daily_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of kept daily cells per category, with the exact cell count."""
    cells = D.bounded_totals(D.category_totals(_clean(spark, base_dir)))
    return S.approx_percentiles(cells, ["Category"], "TotalDuration", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "cells")


def heavy_hitter_contracts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts carrying an outsized share (about 1% or more) of valid records."""
    return S.heavy_hitters(_clean(spark, base_dir), "Contract", share=0.0075)


def shared_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-top boxes seen under more than one contract in valid records (shared or resold boxes)."""
    rows = _clean(spark, base_dir, keep_mac=True).filter(F.col("Mac").isNotNull())
    per_box = rows.groupBy("Mac").agg(
        F.countDistinct("Contract").alias("contracts"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_box.filter(F.col("contracts") >= 2)


def canonical_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily usage table with contract keys in canonical form (NFKC, trimmed, upper case)."""
    return D.canonical_daily_wide(_clean(spark, base_dir), S.canonical_contract_cached)


# --- Expected-result SQL (DuckDB, over views named like the tables) -------

# Validated raw records: flattened fields, file day, parsed duration, first failing test.
VALIDATED_LOG_SQL = r"""
WITH flat AS (
  SELECT file_name, _id, _source IS NOT NULL AS has_source,
         _source.Contract AS Contract, _source.Mac AS Mac,
         _source.TotalDuration AS TotalDuration, _source.AppName AS AppName
  FROM view_log
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
         THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS Date,
    CASE WHEN regexp_full_match(trim(TotalDuration), '[+-]?[0-9]+')
         THEN try_cast(trim(TotalDuration) AS BIGINT) END AS Duration
  FROM flat
), validated AS (
  SELECT *,
    CASE WHEN NOT has_source THEN 'no_source'
         WHEN Date IS NULL THEN 'bad_file_name'
         WHEN Contract IS NULL OR Contract = '' OR contains(Contract, 'None')
              OR contains(Contract, 'NULL') OR lower(trim(Contract)) = 'nan' THEN 'bad_contract'
         WHEN AppName IS NULL OR AppName = '' OR contains(AppName, 'None')
              OR contains(AppName, 'NULL') OR lower(trim(AppName)) = 'nan' THEN 'bad_app'
         WHEN TotalDuration IS NULL OR TotalDuration = '' OR contains(TotalDuration, 'None')
              OR contains(TotalDuration, 'NULL') OR lower(trim(TotalDuration)) = 'nan'
              OR Duration IS NULL THEN 'bad_duration'
    END AS reason,
    CASE WHEN AppName IN ('CHANNEL', 'KPLUS') THEN 'TV'
         WHEN AppName IN ('VOD', 'FIMS', 'BHD') THEN 'Movie'
         WHEN AppName = 'RELAX' THEN 'Relax'
         WHEN AppName = 'CHILD' THEN 'Child'
         WHEN AppName = 'SPORT' THEN 'Sport'
         ELSE 'Error' END AS Category
  FROM dated
), clean AS (
  SELECT file_name, Date, Contract, AppName, Category, Duration AS TotalDuration, Mac
  FROM validated WHERE reason IS NULL
), cells AS (
  SELECT Contract, Date, Category, CAST(sum(TotalDuration) AS BIGINT) AS TotalDuration
  FROM clean WHERE Category <> 'Error' GROUP BY Contract, Date, Category
), daily AS (
  SELECT Contract, Date,
    max(TotalDuration) FILTER (WHERE Category = 'Relax') AS Relax_Duration,
    max(TotalDuration) FILTER (WHERE Category = 'Movie') AS Movie_Duration,
    max(TotalDuration) FILTER (WHERE Category = 'Child') AS Child_Duration,
    max(TotalDuration) FILTER (WHERE Category = 'Sport') AS Sport_Duration,
    max(TotalDuration) FILTER (WHERE Category = 'TV') AS TV_Duration
  FROM cells WHERE TotalDuration BETWEEN 0 AND 86400
  GROUP BY Contract, Date
)
"""

FLATTEN_ENVELOPE_SQL = VALIDATED_LOG_SQL + "SELECT file_name, Contract, Mac, TotalDuration, AppName FROM flat"

DATE_FROM_FILE_NAME_SQL = (
    VALIDATED_LOG_SQL + "SELECT file_name, any_value(Date) AS Date, count(*) AS records FROM dated GROUP BY file_name"
)

CLEAN_LOG_SQL = VALIDATED_LOG_SQL + "SELECT Date, Contract, AppName, TotalDuration FROM clean"

MISSING_LOG_ROWS_SQL = (
    VALIDATED_LOG_SQL
    + "SELECT file_name, Contract, AppName, TotalDuration, reason FROM validated WHERE reason IS NOT NULL"
)

COUNT_MISSING_SQL = (
    VALIDATED_LOG_SQL + "SELECT reason, count(*) AS rows FROM validated WHERE reason IS NOT NULL GROUP BY reason"
)

MAP_CATEGORY_SQL = VALIDATED_LOG_SQL + "SELECT Date, Contract, AppName, Category, TotalDuration FROM clean"

UNMAPPED_APP_NAMES_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT AppName, count(*) AS rows, count(DISTINCT Contract) AS contracts,
       CAST(sum(TotalDuration) AS BIGINT) AS seconds
FROM clean WHERE Category = 'Error' GROUP BY AppName"""
)

DAILY_CATEGORY_TOTALS_SQL = VALIDATED_LOG_SQL + "SELECT Contract, Date, Category, TotalDuration FROM cells"

DAILY_USAGE_LONG_SQL = (
    VALIDATED_LOG_SQL
    + "SELECT Contract, Date, Category, TotalDuration FROM cells WHERE TotalDuration BETWEEN 0 AND 86400"
)

CELLS_OUT_OF_RANGE_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT Contract, Date, Category, TotalDuration,
       CASE WHEN TotalDuration < 0 THEN 'negative' ELSE 'over_day' END AS side
FROM cells WHERE NOT (TotalDuration BETWEEN 0 AND 86400)"""
)

DUPLICATE_LOG_RECORDS_SQL = """
SELECT file_name, _id, _source.Contract AS Contract, count(*) AS copies
FROM view_log
GROUP BY file_name, _index, _type, _id, _score, _source
HAVING count(*) >= 2
"""

DAILY_USAGE_LOAD_SQL = (
    VALIDATED_LOG_SQL
    + "SELECT Contract, Date, Relax_Duration, Movie_Duration, Child_Duration, Sport_Duration, TV_Duration FROM daily"
)

LOG_QUALITY_REPORT_SQL = (
    VALIDATED_LOG_SQL
    + """, file_cells AS (
  SELECT file_name, Contract, Category, sum(TotalDuration) AS s
  FROM clean WHERE Category <> 'Error' GROUP BY file_name, Contract, Category
), per_file AS (
  SELECT file_name, count(*) AS records,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason IS NULL AND Category = 'Error') AS unmapped
  FROM validated GROUP BY file_name
), cell_counts AS (
  SELECT file_name, count(*) AS cells,
         count(*) FILTER (WHERE s < 0) AS cells_negative,
         count(*) FILTER (WHERE s > 86400) AS cells_over_day,
         count(*) FILTER (WHERE s BETWEEN 0 AND 86400) AS cells_kept
  FROM file_cells GROUP BY file_name
)
SELECT p.file_name, p.records, p.rejected, p.unmapped,
       coalesce(c.cells, 0) AS cells, coalesce(c.cells_negative, 0) AS cells_negative,
       coalesce(c.cells_over_day, 0) AS cells_over_day, coalesce(c.cells_kept, 0) AS cells_kept
FROM per_file p LEFT JOIN cell_counts c USING (file_name)"""
)

# Monthly profile over the rebuilt daily rows (also the stored-table profile with `daily` swapped).
PROFILE_FROM_DAILY_SQL = """
, totals AS (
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
)
"""

LOG_TO_MONTHLY_PROFILE_SQL = VALIDATED_LOG_SQL + PROFILE_FROM_DAILY_SQL + "SELECT * FROM profile"

APP_USAGE_SUMMARY_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT AppName, any_value(Category) AS Category, count(*) AS records,
       count(DISTINCT Contract) AS contracts, CAST(sum(TotalDuration) AS BIGINT) AS seconds,
       count(DISTINCT Date) AS active_days
FROM clean WHERE Category <> 'Error' GROUP BY AppName"""
)

APP_CATALOG_COVERAGE_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT c.AppName, c.rows, a.app_name IS NOT NULL AS in_catalog,
       CASE WHEN a.is_mapped THEN a.category END AS category
FROM (SELECT AppName, count(*) AS rows FROM clean GROUP BY AppName) c
LEFT JOIN app_catalog a ON a.app_name = c.AppName"""
)

DEVICES_PER_CONTRACT_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT Contract, count(DISTINCT Mac) AS devices, count(*) AS records,
       count(*) FILTER (WHERE Mac IS NULL) AS records_without_device
FROM clean GROUP BY Contract"""
)

SHARED_DEVICES_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT Mac, count(DISTINCT Contract) AS contracts, count(*) AS records
FROM clean WHERE Mac IS NOT NULL GROUP BY Mac HAVING count(DISTINCT Contract) >= 2"""
)

HEAVY_HITTER_CONTRACTS_EXACT_SQL = (
    VALIDATED_LOG_SQL
    + """SELECT Contract, count(*) AS approx_rows FROM clean GROUP BY Contract
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM clean)"""
)
