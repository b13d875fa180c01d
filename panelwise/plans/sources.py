"""Ingestion of the raw deliveries and the source tables a panel is built from.

Registered jobs return lazy DataFrames; the ``*_job`` functions additionally
commit their result as a table version under a caller-given path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.stats import pearson
from panelwise.operators.panel import event_counts, weighted_rollup
from panelwise.operators.quantiles import exact_median
from panelwise.plans.common import panel, raw_panel
from panelwise.plans.sql_common import CLEAN_PANEL_CTE
from panelwise.session import scratch_path
from panelwise.sources import ingest
from panelwise.sources.readers import read_table
from panelwise.sources.schemas import SCHEMAS
from panelwise.spec import TARGET

ROLLUP_MEASURES = ["median_hh_income", "renter_median_income", "median_gross_rent",
                   "median_contract_rent", "rent_burden_30plus_pct", "rent_burden_50plus_pct",
                   "vacancy_rate", "unemployment_rate", "gini_coefficient", "severe_crowding_rate",
                   "transit_commute_rate"]


# --- filings -------------------------------------------------------------------------------

def ingest_eviction_filings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest delivered version of every filing, merged into the filings table at ``table``.

    The delivery is read with an explicit schema and upserted (newer ``ingested_at`` wins).
    Deliveries may come in any order and more than once, also after a run that stopped half
    way. Without ``table``, a new one is started in the shared folder.
    """
    return ingest.merge_filings(spark, read_table(spark, data_dir, "eviction_filings"), table or scratch_path(spark, "filings"))


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_filings(read_table(spark, data_dir, "eviction_filings"))


INGEST_EVICTION_FILINGS_SQL = """SELECT filing_id, arg_max_null(nta_code, ingested_at) AS nta_code,
  arg_max_null(filed_at, ingested_at) AS filed_at, arg_max_null(residential, ingested_at) AS residential,
  lower(trim(arg_max_null(filing_status, ingested_at), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS filing_status,
  arg_max_null(premises_address, ingested_at) AS premises_address, max(ingested_at) AS ingested_at
FROM eviction_filings GROUP BY filing_id"""

LATEST_FILINGS_CTE = f"latest AS ({INGEST_EVICTION_FILINGS_SQL})"


def eviction_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential and all filings per panel neighbourhood-year, zero where none."""
    filings = latest_filings(spark, data_dir).where(F.col("nta_code").isNotNull()).select(
        "nta_code", F.year("filed_at").alias("year"), "residential")
    exposure = raw_panel(spark, data_dir).select("nta_code", "year")
    return event_counts(filings, exposure, ["nta_code", "year"],
                        {"residential_filings": F.col("residential"), "all_filings": None})


EVICTION_FILING_COUNTS_SQL = f"""WITH {LATEST_FILINGS_CTE},
e AS (SELECT DISTINCT nta_code, year FROM nta_panel),
c AS (SELECT nta_code, year(filed_at) AS year, count(*) FILTER (WHERE residential) AS r, count(*) AS a
      FROM latest WHERE nta_code IS NOT NULL GROUP BY 1, 2)
SELECT e.nta_code, e.year, coalesce(r, 0) AS residential_filings, coalesce(a, 0) AS all_filings
FROM e LEFT JOIN c ON e.nta_code = c.nta_code AND e.year = c.year"""


def hot_neighbourhood_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential filings per neighbourhood and month with the month's share.

    Map-side partial counts absorb the one neighbourhood that holds a tenth of
    all filings; the share window runs on the aggregated (nta, month) table.
    """
    from pyspark.sql import Window

    counted = latest_filings(spark, data_dir).where(F.col("residential"))
    monthly = counted.groupBy("nta_code", F.trunc("filed_at", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("filings"))
    return monthly.withColumn("share", F.col("filings") / F.sum("filings").over(
        Window.partitionBy("month")))


HOT_NEIGHBOURHOOD_MONTHLY_SQL = f"""WITH {LATEST_FILINGS_CTE},
m AS (SELECT nta_code, CAST(date_trunc('month', filed_at) AS DATE) AS month, count(*) AS filings
      FROM latest WHERE residential GROUP BY 1, 2)
SELECT nta_code, month, filings, filings / sum(filings) OVER (PARTITION BY month) AS share FROM m"""


def filing_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each (normalised) filing status per borough and filing year."""
    from pyspark.sql import Window

    boroughs = raw_panel(spark, data_dir).select("nta_code", "borough_name").where(
        F.col("borough_name").isNotNull()).distinct()
    # counted per neighbourhood first, so that a join never meets single filings
    local = latest_filings(spark, data_dir).groupBy(
        "nta_code", F.year("filed_at").alias("year"), "filing_status").agg(F.count(F.lit(1)).alias("filings"))
    counts = local.join(boroughs, "nta_code", "left").groupBy(
        F.coalesce(F.col("borough_name"), F.lit("unknown")).alias("borough_name"), "year", "filing_status").agg(
        F.sum("filings").alias("filings"))
    return counts.withColumn("share", F.col("filings") / F.sum("filings").over(
        Window.partitionBy("borough_name", "year")))


FILING_STATUS_MIX_SQL = f"""WITH {LATEST_FILINGS_CTE},
b AS (SELECT DISTINCT nta_code, borough_name FROM nta_panel WHERE borough_name IS NOT NULL),
c AS (SELECT coalesce(b.borough_name, 'unknown') AS borough_name, year(filed_at) AS year, filing_status,
             count(*) AS filings FROM latest LEFT JOIN b ON latest.nta_code = b.nta_code GROUP BY 1, 2, 3)
SELECT *, filings / sum(filings) OVER (PARTITION BY borough_name, year) AS share FROM c"""


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Per filing year: filings whose first delivery came more than ``days`` after filing."""
    first = ingest.first_deliveries(read_table(spark, data_dir, "eviction_filings"))
    late = (F.unix_micros("ingested_at") - F.unix_micros("filed_at")) > F.lit(days * 86_400_000_000)
    out = first.groupBy(F.year("filed_at").alias("year")).agg(
        F.count_distinct("filing_id").alias("filings"), F.count_if(late).alias("late"))
    return out.withColumn("late_share", F.col("late") / F.col("filings"))


LATE_ARRIVAL_REPORT_SQL = """WITH f AS (SELECT filing_id, arg_min_null(filed_at, ingested_at) AS filed_at,
  min(ingested_at) AS ingested_at FROM eviction_filings GROUP BY filing_id)
SELECT year(filed_at) AS year, count(DISTINCT filing_id) AS filings,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(filed_at) > 365 * 86400000000) AS late,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(filed_at) > 365 * 86400000000) / count(DISTINCT filing_id) AS late_share
FROM f GROUP BY 1"""


def approx_distinct_addresses(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ count of distinct normalised addresses per neighbourhood."""
    rows = read_table(spark, data_dir, "eviction_filings").where(F.col("nta_code").isNotNull())
    return rows.groupBy("nta_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.lower(F.trim("premises_address")), rsd).alias("addresses"))


def eviction_rate_vs_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = eviction_filing_counts(spark, data_dir)
    rows = panel(spark, data_dir).select("nta_code", "year", "borough_name", TARGET).join(
        counts, ["nta_code", "year"]).where(F.col(TARGET).isNotNull())
    return rows.groupBy("borough_name").agg(
        F.count(F.lit(1)).alias("n"),
        pearson(TARGET, "residential_filings").alias("r"))


EVICTION_RATE_VS_BURDEN_SQL = f"""WITH {CLEAN_PANEL_CTE}, {LATEST_FILINGS_CTE},
e AS (SELECT DISTINCT nta_code, year FROM nta_panel),
c AS (SELECT nta_code, year(filed_at) AS year, count(*) FILTER (WHERE residential) AS r
      FROM latest WHERE nta_code IS NOT NULL GROUP BY 1, 2),
k AS (SELECT e.nta_code, e.year, CAST(coalesce(r, 0) AS DOUBLE) AS x FROM e LEFT JOIN c ON e.nta_code = c.nta_code AND e.year = c.year),
j AS (SELECT borough_name, {TARGET} AS y, x FROM clean JOIN k ON clean.nta_code = k.nta_code AND clean.year = k.year
      WHERE {TARGET} IS NOT NULL)
SELECT borough_name, count(*) AS n,
  CASE WHEN count(*) < 2 OR regr_sxx(y, x) = 0 OR regr_syy(y, x) = 0 THEN NULL
       ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM j GROUP BY borough_name"""


# --- survey and crosswalk --------------------------------------------------------------------

def ingest_tract_survey(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest release per (tract_id, year), upserted into the survey table at ``table``.

    Without ``table``, a new one is started in the shared folder.
    """
    return ingest.merge_survey(spark, read_table(spark, data_dir, "tract_survey"), table or scratch_path(spark, "survey"))


def latest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_survey(read_table(spark, data_dir, "tract_survey"))


def _survey_col(c: str) -> str:
    from panelwise.spec import DOLLAR_COLUMNS

    x = f"arg_max_null({c}, released_at)"
    cond = f"NOT isfinite({x})" + (f" OR {x} < 0" if c in DOLLAR_COLUMNS else "")
    return f"CASE WHEN {cond} THEN NULL ELSE {x} END AS {c}"


INGEST_TRACT_SURVEY_SQL = f"""SELECT tract_id, year,
  {", ".join(_survey_col(f.name) for f in SCHEMAS["tract_survey"].fields[2:-1])},
  max(released_at) AS released_at
FROM tract_survey GROUP BY tract_id, year"""


def clean_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tract-to-neighbourhood crosswalk; unmapped tracts go to a quarantine table.

    Both tables are committed under the shared folder; the cleaned one is returned.
    """
    mapped, quarantined = ingest.split_crosswalk(read_table(spark, data_dir, "tract_crosswalk"))
    base = scratch_path(spark, "crosswalk")
    ingest.commit_version(quarantined, os.path.join(base, "quarantine"))
    ingest.commit_version(mapped, os.path.join(base, "clean"))
    return ingest.read_current(spark, os.path.join(base, "clean"))


def crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.split_crosswalk(read_table(spark, data_dir, "tract_crosswalk"))[0]


CLEAN_CROSSWALK_SQL = """SELECT tract_id, nta_code, nta_name,
  CASE lower(trim(borough_name)) WHEN 'bronx' THEN 'Bronx' WHEN 'brooklyn' THEN 'Brooklyn'
       WHEN 'manhattan' THEN 'Manhattan' WHEN 'queens' THEN 'Queens' END AS borough_name
FROM tract_crosswalk WHERE nta_code IS NOT NULL"""


def tract_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted neighbourhood-year values from the cleaned survey."""
    survey = latest_survey(spark, data_dir)
    joined = survey.join(crosswalk(spark, data_dir).select("tract_id", "nta_code"), "tract_id")
    return weighted_rollup(joined, ["nta_code", "year"], ROLLUP_MEASURES, "population")


def _rollup_col(c: str) -> str:
    return (f"sum(population * {c}) FILTER (WHERE {c} IS NOT NULL AND population IS NOT NULL)"
            f" / nullif(sum(population) FILTER (WHERE {c} IS NOT NULL AND population IS NOT NULL), 0) AS {c}")


TRACT_ROLLUP_SQL = f"""WITH s AS ({INGEST_TRACT_SURVEY_SQL}),
x AS (SELECT tract_id, nta_code FROM tract_crosswalk WHERE nta_code IS NOT NULL)
SELECT nta_code, year, sum(population) AS population, {", ".join(_rollup_col(c) for c in ROLLUP_MEASURES)}
FROM s JOIN x ON s.tract_id = x.tract_id GROUP BY nta_code, year"""


def survey_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey year: tracts, revised (tract, year) pairs and their mean income revision."""
    from panelwise.spec import DOLLAR_COLUMNS

    raw = read_table(spark, data_dir, "tract_survey").dropDuplicates()
    income = F.when(F.col("median_hh_income") < 0, F.lit(None)).otherwise(F.col("median_hh_income"))
    assert "median_hh_income" in DOLLAR_COLUMNS
    pairs = raw.groupBy("tract_id", "year").agg(
        F.count_distinct("released_at").alias("_releases"),
        F.min_by(income, "released_at").alias("_first"),
        F.max_by(income, "released_at").alias("_last"))
    revised = F.col("_releases") > 1
    return pairs.groupBy("year").agg(
        F.count_distinct("tract_id").alias("tracts"),
        F.count_if(revised).alias("revised"),
        F.avg(F.when(revised, F.col("_last") - F.col("_first"))).alias("mean_income_change"))


SURVEY_REVISION_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM tract_survey),
p AS (SELECT tract_id, year, count(DISTINCT released_at) AS k,
        arg_min_null(CASE WHEN median_hh_income < 0 THEN NULL ELSE median_hh_income END, released_at) AS f,
        arg_max_null(CASE WHEN median_hh_income < 0 THEN NULL ELSE median_hh_income END, released_at) AS l
      FROM d GROUP BY tract_id, year)
SELECT year, count(DISTINCT tract_id) AS tracts, count(*) FILTER (WHERE k > 1) AS revised,
       avg(l - f) FILTER (WHERE k > 1) AS mean_income_change FROM p GROUP BY year"""


# --- rent index -------------------------------------------------------------------------------

def ingest_rent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with repaired ZIP codes and repeats removed, committed as a table version."""
    table = scratch_path(spark, "rent_readings")
    cleaned = ingest.clean_rent_observations(read_table(spark, data_dir, "rent_observations"))
    ingest.commit_version(cleaned, table)
    return ingest.read_current(spark, table, SCHEMAS["rent_observations"])


def rent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_rent_observations(read_table(spark, data_dir, "rent_observations"))


INGEST_RENT_OBSERVATIONS_SQL = """SELECT DISTINCT CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code,
  observed_at, zori FROM rent_observations"""


def zip_annual_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rent_readings(spark, data_dir)
    return rows.groupBy("zip_code", F.year("observed_at").alias("year")).agg(F.avg("zori").alias("zori"))


ZIP_ANNUAL_RENT_SQL = f"""WITH r AS ({INGEST_RENT_OBSERVATIONS_SQL})
SELECT zip_code, year(observed_at) AS year, avg(zori) AS zori FROM r GROUP BY 1, 2"""


def citywide_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide yearly index: exact median of the ZIP annual values."""
    annual = zip_annual_rent(spark, data_dir)
    return exact_median(annual, "zori", ["year"], "zillow_rent_index", "n_zips").select(
        "year", "zillow_rent_index", "n_zips")


CITYWIDE_RENT_INDEX_SQL = f"""WITH r AS ({INGEST_RENT_OBSERVATIONS_SQL}),
a AS (SELECT zip_code, year(observed_at) AS year, avg(zori) AS zori FROM r GROUP BY 1, 2)
SELECT year, median(zori) AS zillow_rent_index, count(zori) AS n_zips FROM a WHERE zori IS NOT NULL GROUP BY year"""


def rent_index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rent_readings(spark, data_dir)
    month = F.trunc("observed_at", "month").cast("date")
    valued = F.col("zori").isNotNull()
    return rows.groupBy("zip_code").agg(
        F.min(F.when(valued, month)).alias("first_month"),
        F.max(F.when(valued, month)).alias("last_month"),
        F.count_distinct(month).alias("months"),
        F.count_distinct(F.when(valued, month)).alias("valued"))


RENT_INDEX_COVERAGE_SQL = f"""WITH r AS ({INGEST_RENT_OBSERVATIONS_SQL})
SELECT zip_code, min(CAST(date_trunc('month', observed_at) AS DATE)) FILTER (WHERE zori IS NOT NULL) AS first_month,
  max(CAST(date_trunc('month', observed_at) AS DATE)) FILTER (WHERE zori IS NOT NULL) AS last_month,
  count(DISTINCT date_trunc('month', observed_at)) AS months,
  count(DISTINCT date_trunc('month', observed_at)) FILTER (WHERE zori IS NOT NULL) AS valued
FROM r GROUP BY zip_code"""


# --- filings relative to renter households -------------------------------------------------

def filings_per_renter_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential filings per renter household for every surveyed neighbourhood-year.

    Renter households are summed over the neighbourhood's mapped tracts from the
    latest survey release; filings count the latest version of each residential
    filing. Both sides are aggregated to (nta_code, year) before they meet, so the
    busy neighbourhood's filings collapse map-side. A year without filings counts
    0; the rate is NULL where no renter household is known.
    """
    xw = crosswalk(spark, data_dir).select("tract_id", "nta_code")
    renters = latest_survey(spark, data_dir).join(xw, "tract_id").groupBy("nta_code", "year").agg(
        F.sum("renter_households").alias("renter_households"))
    filings = latest_filings(spark, data_dir).where(
        F.col("nta_code").isNotNull() & F.col("residential")).groupBy(
        "nta_code", F.year("filed_at").alias("year")).agg(F.count(F.lit(1)).alias("_filings"))
    out = renters.join(filings, ["nta_code", "year"], "left")
    n = F.coalesce(F.col("_filings"), F.lit(0))
    return out.select("nta_code", "year", n.cast("long").alias("residential_filings"), "renter_households",
                      F.try_divide(n.cast("double"), F.when(F.col("renter_households") > 0,
                                                            F.col("renter_households"))).alias("filing_rate"))


def filing_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: the pooled yearly filing rate and its least-squares change per year.

    The yearly rate is all residential filings over all renter households of
    the borough's neighbourhoods that have renters; the trend is the slope of
    that rate on the year, with the first and last year's rate beside it.
    """
    rates = filings_per_renter_household(spark, data_dir).where(F.col("renter_households") > 0)
    boroughs = crosswalk(spark, data_dir).groupBy("nta_code").agg(F.min("borough_name").alias("borough_name"))
    yearly = rates.join(boroughs, "nta_code").where(F.col("borough_name").isNotNull()).groupBy(
        "borough_name", "year").agg(
        (F.sum("residential_filings") / F.sum("renter_households")).alias("rate"))
    return yearly.groupBy("borough_name").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("rate", "year").alias("first_rate"), F.max_by("rate", "year").alias("last_rate"),
        F.regr_slope("rate", "year").alias("slope_per_year"))


_RENTER_RATES_CTE = f"""{LATEST_FILINGS_CTE},
s AS ({INGEST_TRACT_SURVEY_SQL}),
x AS (SELECT tract_id, nta_code FROM tract_crosswalk WHERE nta_code IS NOT NULL),
r AS (SELECT nta_code, year, sum(renter_households) AS renter_households FROM s JOIN x ON s.tract_id = x.tract_id
      GROUP BY nta_code, year),
f AS (SELECT nta_code, year(filed_at) AS year, count(*) AS n FROM latest WHERE nta_code IS NOT NULL AND residential
      GROUP BY 1, 2),
rates AS (SELECT r.nta_code, r.year, coalesce(f.n, 0) AS residential_filings, r.renter_households,
            CASE WHEN r.renter_households > 0 THEN coalesce(f.n, 0) / r.renter_households END AS filing_rate
          FROM r LEFT JOIN f ON r.nta_code = f.nta_code AND r.year = f.year)"""

FILINGS_PER_RENTER_HOUSEHOLD_SQL = f"WITH {_RENTER_RATES_CTE} SELECT * FROM rates"

FILING_RATE_TREND_SQL = f"""WITH {_RENTER_RATES_CTE},
b AS (SELECT nta_code, min(borough_name) AS borough_name FROM ({CLEAN_CROSSWALK_SQL}) GROUP BY nta_code),
y AS (SELECT borough_name, year, sum(residential_filings) / sum(renter_households) AS rate
      FROM rates JOIN b ON rates.nta_code = b.nta_code
      WHERE renter_households > 0 AND borough_name IS NOT NULL GROUP BY borough_name, year)
SELECT borough_name, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
  arg_min(rate, year) AS first_rate, arg_max(rate, year) AS last_rate, regr_slope(rate, year) AS slope_per_year
FROM y GROUP BY borough_name"""
