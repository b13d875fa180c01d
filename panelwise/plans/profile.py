"""Profiling and exploration of the neighbourhood panel.

Each function reads the tables under ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables and serve as reference answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions.scalar import DERIVED_EXPRESSIONS, rank_label
from panelwise.operators import profile as prof
from panelwise.operators.panel import add_growth, add_lags, group_codes
from panelwise.operators.quantiles import exact_median
from panelwise.operators.relational import pivot_periods, top_k_per_group
from panelwise.plans.common import panel, raw_panel
from panelwise.plans.sql_common import CLEAN_PANEL_CTE, DERIVED_COLS
from panelwise.spec import (FIRST_YEAR, LAG_SOURCES, LAST_YEAR, PANDEMIC_YEARS, PANEL_COLUMNS,
                            PANEL_DOUBLES, TARGET)

YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel table that every analysis starts from, written once for each delivery."""
    return panel(spark, data_dir).select(*PANEL_COLUMNS)


LOAD_PANEL_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean"


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.panel_overview(panel(spark, data_dir), "nta_code", "year")


PANEL_OVERVIEW_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT count(*) AS n_rows, CAST(31 AS INTEGER) AS n_columns, count(DISTINCT nta_code) AS n_entities,
       min(year) AS first_year, max(year) AS last_year FROM clean"""


def borough_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct boroughs as stored, with neighbourhood and distinct-row counts."""
    rows = raw_panel(spark, data_dir).dropDuplicates().where(F.col("borough_name").isNotNull())
    return rows.groupBy("borough_name").agg(
        F.count_distinct("nta_code").alias("n_entities"),
        F.count(F.lit(1)).alias("n_rows")).orderBy("borough_name")


BOROUGH_LIST_SQL = """WITH d AS (SELECT DISTINCT * FROM nta_panel)
SELECT borough_name, count(DISTINCT nta_code) AS n_entities, count(*) AS n_rows
FROM d WHERE borough_name IS NOT NULL GROUP BY borough_name ORDER BY borough_name"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_profile(load_panel(spark, data_dir))


NULL_PROFILE_SQL = f"""WITH {CLEAN_PANEL_CTE},
m AS (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in PANEL_COLUMNS)} FROM clean)
      ON COLUMNS(*) INTO NAME column_name VALUE missing),
t AS (SELECT count(*) AS n FROM clean)
SELECT column_name, missing, missing / n AS missing_share,
       CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank
FROM m, t"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe(panel(spark, data_dir), PANEL_DOUBLES)


def _describe_one(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS missing,
  avg({c}) AS mean, median({c}) AS median, stddev_samp({c}) AS std, min({c}) AS min, max({c}) AS max,
  CASE WHEN count({c}) < 3 OR var_pop({c}) = 0 THEN NULL
       ELSE avg(power({c} - (SELECT avg({c}) FROM clean), 3))
            / power(avg(power({c} - (SELECT avg({c}) FROM clean), 2)), 1.5) END AS skewness
FROM clean"""


DESCRIBE_COLUMNS_SQL = f"""WITH {CLEAN_PANEL_CTE},
d AS ({" UNION ALL ".join(_describe_one(c) for c in PANEL_DOUBLES)})
SELECT *, CASE WHEN n < 3 THEN NULL ELSE skewness * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness_adjusted
FROM d"""


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 45) -> DataFrame:
    return prof.histogram(panel(spark, data_dir), TARGET, bins)


def histogram_sql(source: str, col: str, bins: int = 45) -> str:
    """Reference SQL for an equal-width histogram of ``col`` over the relation ``source``."""
    return f"""v AS (SELECT {col} AS x FROM {source} WHERE {col} IS NOT NULL),
r0 AS (SELECT count(*) AS n, min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT n, lo, hi, (hi - lo) / {bins} AS w FROM r),
c AS (SELECT CAST(least(floor((x - lo) / w) + 1, {bins}) AS INTEGER) AS bin, count(*) AS cnt
      FROM v, rw GROUP BY 1),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range({bins}))
SELECT g.bin, lo + (g.bin - 1) * w AS lo, CASE WHEN g.bin = {bins} THEN hi ELSE lo + g.bin * w END AS hi,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM g CROSS JOIN rw LEFT JOIN c ON g.bin = c.bin WHERE n > 0"""


TARGET_HISTOGRAM_SQL = f"WITH {CLEAN_PANEL_CTE}, {histogram_sql('clean', TARGET)}"


def target_density(spark: SparkSession, data_dir: str, points: int = 300) -> DataFrame:
    return prof.kde(panel(spark, data_dir), TARGET, points)


TARGET_DENSITY_SQL = f"""WITH {CLEAN_PANEL_CTE},
v AS (SELECT {TARGET} AS x FROM clean WHERE {TARGET} IS NOT NULL),
p AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * power(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point_index, lo + range * (hi - lo) / 299 AS x, n, h FROM range(300), p)
SELECT point_index, g.x, sum(exp(-power((g.x - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point_index, g.x, n, h"""


def borough_violin_stats(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    return prof.violin_stats(panel(spark, data_dir), TARGET, "borough_name", points)


BOROUGH_VIOLIN_STATS_SQL = f"""WITH {CLEAN_PANEL_CTE},
v AS (SELECT borough_name AS b, {TARGET} AS x FROM clean WHERE {TARGET} IS NOT NULL AND borough_name IS NOT NULL),
p AS (SELECT b, count(*) AS n, min(x) AS mn, max(x) AS mx, median(x) AS med,
             stddev_samp(x) * power(count(*), -0.2) AS h FROM v GROUP BY b),
g AS (SELECT b, CAST(range AS INTEGER) AS point_index, mn + range * (mx - mn) / 99 AS gx, n, h, mn, mx, med
      FROM p, range(100))
SELECT g.b AS borough_name, point_index, gx AS x,
  CASE WHEN n < 2 OR h IS NULL OR h <= 0 THEN NULL
       ELSE sum(exp(-power((gx - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) END AS density,
  med AS median, mn AS min, mx AS max
FROM g JOIN v ON g.b = v.b GROUP BY g.b, point_index, gx, n, h, mn, mx, med"""


def borough_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(panel(spark, data_dir), TARGET, "borough_name")


BOROUGH_BOX_STATS_SQL = f"""WITH {CLEAN_PANEL_CTE},
v AS (SELECT borough_name AS b, {TARGET} AS x FROM clean WHERE {TARGET} IS NOT NULL AND borough_name IS NOT NULL),
q AS (SELECT b, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY b),
w AS (SELECT q.b, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN v ON q.b = v.b GROUP BY q.b)
SELECT q.b AS borough_name, n, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM v WHERE v.b = q.b AND (x < whisker_low OR x > whisker_high)) AS outliers
FROM q JOIN w ON q.b = w.b"""


def trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.trend_bands(panel(spark, data_dir), TARGET, "borough_name", "year")


TREND_BANDS_SQL = f"""WITH {CLEAN_PANEL_CTE},
t AS (SELECT borough_name, year, count({TARGET}) AS n, avg({TARGET}) AS mean, stddev_samp({TARGET}) AS std
      FROM clean WHERE {TARGET} IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name, year)
SELECT borough_name, year, n, mean, std, mean - std AS lower, mean + std AS upper FROM t"""


def income_burden_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.ols_trend(panel(spark, data_dir), "median_hh_income", TARGET, 1000.0)


INCOME_BURDEN_TREND_SQL = f"""WITH {CLEAN_PANEL_CTE},
p AS (SELECT median_hh_income / 1000 AS x, {TARGET} AS y FROM clean
      WHERE median_hh_income IS NOT NULL AND {TARGET} IS NOT NULL)
SELECT count(*) AS n,
  CASE WHEN regr_sxx(y, x) = 0 THEN NULL ELSE regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  CASE WHEN regr_sxx(y, x) = 0 THEN NULL ELSE avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
  CASE WHEN count(*) < 2 OR regr_sxx(y, x) = 0 OR regr_syy(y, x) = 0 THEN NULL
       ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p"""


def value_grid(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    p = panel(spark, data_dir)
    fit = prof.ols_trend(p, "median_hh_income", TARGET, 1000.0)
    return prof.value_grid(p, "median_hh_income", fit, points, 1000.0)


VALUE_GRID_SQL = f"""WITH {CLEAN_PANEL_CTE},
p AS (SELECT median_hh_income / 1000 AS x, {TARGET} AS y FROM clean
      WHERE median_hh_income IS NOT NULL AND {TARGET} IS NOT NULL),
fit AS (SELECT CASE WHEN regr_sxx(y, x) = 0 THEN NULL ELSE regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
               CASE WHEN regr_sxx(y, x) = 0 THEN NULL ELSE avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept
        FROM p),
r AS (SELECT min(median_hh_income / 1000) AS lo, max(median_hh_income / 1000) AS hi FROM clean)
SELECT CAST(range AS INTEGER) AS point_index, lo + range * (hi - lo) / 199 AS x,
       intercept + slope * (lo + range * (hi - lo) / 199) AS fitted
FROM range(200), r, fit"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(panel(spark, data_dir), PANEL_DOUBLES)


def _corr_pair(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n,
  CASE WHEN regr_count({a}, {b}) < 2 OR regr_sxx({a}, {b}) = 0 OR regr_syy({a}, {b}) = 0 THEN NULL
       ELSE regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM clean"""


CORRELATION_MATRIX_SQL = f"""WITH {CLEAN_PANEL_CTE}
{" UNION ALL ".join(_corr_pair(PANEL_DOUBLES[i], PANEL_DOUBLES[j])
                    for i in range(len(PANEL_DOUBLES)) for j in range(i))}"""

MEDIAN_COLUMNS_2022 = [TARGET, "median_hh_income", "median_gross_rent", "unemployment_rate",
                       "vacancy_rate", "renter_share"]


def borough_medians_2022(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    rows = panel(spark, data_dir).where(
        (F.col("year") == year) & F.col(TARGET).isNotNull() & F.col("borough_name").isNotNull())
    return prof.group_medians(rows, MEDIAN_COLUMNS_2022, ["borough_name"], "n")


BOROUGH_MEDIANS_2022_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT borough_name, count(*) AS n, {", ".join(f"median({c}) AS {c}" for c in MEDIAN_COLUMNS_2022)}
FROM clean WHERE year = 2022 AND {TARGET} IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name"""


def borough_burden_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    med = borough_medians_2022(spark, data_dir).where(F.col(TARGET).isNotNull())
    ranked = med.select("borough_name", F.col(TARGET).alias("median_burden"), F.row_number().over(
        Window.orderBy(F.col(TARGET).desc(), "borough_name")).cast("int").alias("rank"))
    return ranked.select("borough_name", "median_burden", "rank", rank_label("rank").alias("rank_label"),
                         rank_label("rank", "borough_name").alias("borough_label"))


BOROUGH_BURDEN_RANKING_SQL = f"""WITH {CLEAN_PANEL_CTE},
m AS (SELECT borough_name, median({TARGET}) AS median_burden FROM clean
      WHERE year = 2022 AND {TARGET} IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY median_burden DESC, borough_name) AS INTEGER) AS rank FROM m)
SELECT borough_name, median_burden, rank, '#' || rank AS rank_label, borough_name || '(#' || rank || ')' AS borough_label
FROM r"""


def median_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = panel(spark, data_dir).where(F.col(TARGET).isNotNull() & F.col("borough_name").isNotNull())
    return exact_median(rows, TARGET, ["borough_name", "year"], "median", None)


MEDIAN_HISTORY_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT borough_name, year, median({TARGET}) AS median FROM clean
WHERE {TARGET} IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name, year"""


def median_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_periods(median_history(spark, data_dir), "borough_name", "year", "median", YEARS)


MEDIAN_HISTORY_WIDE_SQL = f"""WITH {CLEAN_PANEL_CTE},
h AS ({MEDIAN_HISTORY_SQL.split(CLEAN_PANEL_CTE, 1)[1]})
SELECT borough_name, {", ".join(f"max(median) FILTER (WHERE year = {y}) AS y{y}" for y in YEARS)}
FROM h GROUP BY borough_name"""


def rent_index_to_base(spark: SparkSession, data_dir: str, base: int = FIRST_YEAR) -> DataFrame:
    rows = panel(spark, data_dir).where(F.col("borough_name").isNotNull())
    return prof.index_to_base(rows, ["median_gross_rent", "median_hh_income"], "borough_name",
                              "year", base, ["rent_index", "income_index"])


RENT_INDEX_TO_BASE_SQL = f"""WITH {CLEAN_PANEL_CTE},
m AS (SELECT borough_name, year, avg(median_gross_rent) AS r, avg(median_hh_income) AS i FROM clean
      WHERE borough_name IS NOT NULL GROUP BY borough_name, year),
b AS (SELECT borough_name, r AS r0, i AS i0 FROM m WHERE year = 2012)
SELECT m.borough_name, m.year, r / nullif(r0, 0) * 100 AS rent_index, i / nullif(i0, 0) * 100 AS income_index
FROM m JOIN b ON m.borough_name = b.borough_name"""


def top_neighbourhoods_per_borough(spark: SparkSession, data_dir: str, k: int = 10,
                                   year: int = LAST_YEAR) -> DataFrame:
    rows = panel(spark, data_dir).where((F.col("year") == year) & F.col(TARGET).isNotNull()
                                        & F.col("borough_name").isNotNull())
    top = top_k_per_group(rows, "borough_name", [F.col(TARGET).desc(), F.col("nta_code")], k)
    return top.select("borough_name", F.col("rank").cast("int"), "nta_code", "nta_name", TARGET)


TOP_NEIGHBOURHOODS_PER_BOROUGH_SQL = f"""WITH {CLEAN_PANEL_CTE},
r AS (SELECT borough_name, CAST(row_number() OVER (PARTITION BY borough_name ORDER BY {TARGET} DESC, nta_code) AS INTEGER) AS rank,
             nta_code, nta_name, {TARGET}
      FROM clean WHERE year = 2022 AND {TARGET} IS NOT NULL AND borough_name IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = panel(spark, data_dir).where(F.col(TARGET).isNotNull())
    return rows.groupBy("nta_code").agg(F.max("year").alias("last_year"),
                                        F.max_by(TARGET, "year").alias(TARGET))


LATEST_OBSERVATION_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT nta_code, max(year) AS last_year, arg_max({TARGET}, year) AS {TARGET}
FROM clean WHERE {TARGET} IS NOT NULL GROUP BY nta_code"""


def top_burden_rows(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    rows = panel(spark, data_dir).where(F.col(TARGET).isNotNull())
    order = [F.col(TARGET).desc(), F.col("nta_code"), F.col("year")]
    top = rows.select("nta_code", "year", "borough_name", TARGET).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "nta_code", "year", "borough_name", TARGET)


TOP_BURDEN_ROWS_SQL = f"""WITH {CLEAN_PANEL_CTE},
r AS (SELECT CAST(row_number() OVER (ORDER BY {TARGET} DESC, nta_code, year) AS INTEGER) AS rank,
             nta_code, year, borough_name, {TARGET} FROM clean WHERE {TARGET} IS NOT NULL)
SELECT * FROM r WHERE rank <= 15"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return panel(spark, data_dir).select("nta_code", "year", "borough_name", TARGET).orderBy(
        "nta_code", "year").limit(n)


PREVIEW_ROWS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT nta_code, year, borough_name, {TARGET} FROM clean ORDER BY nta_code, year LIMIT 3"""


def panel_gap_report(spark: SparkSession, data_dir: str, base: int = FIRST_YEAR) -> DataFrame:
    p = panel(spark, data_dir)
    out = p.groupBy("nta_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
        F.max(F.col("year") == base).alias("has_base"),
        F.count_if(F.col(TARGET).isNull()).alias("missing_targets"))
    return out.select("nta_code", "first_year", "last_year", "n_years",
                      (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).alias("missing_years"),
                      "has_base", "missing_targets")


PANEL_GAP_REPORT_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT nta_code, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
  max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years, bool_or(year = 2012) AS has_base,
  count(*) FILTER (WHERE {TARGET} IS NULL) AS missing_targets
FROM clean GROUP BY nta_code"""


def panel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir).select("nta_code", "year", *LAG_SOURCES)
    out = add_lags(p, LAG_SOURCES, "nta_code", "year")
    return out.select("nta_code", "year", *[f"{c}_lag1" for c in LAG_SOURCES])


PANEL_LAGS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT c.nta_code, c.year, {", ".join(f"p.{s} AS {s}_lag1" for s in LAG_SOURCES)}
FROM clean c LEFT JOIN clean p ON p.nta_code = c.nta_code AND p.year = c.year - 1"""


def panel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir).select("nta_code", "year", "median_hh_income", "median_gross_rent")
    out = add_growth(p, ["median_hh_income", "median_gross_rent"], "nta_code", "year",
                     ["income_growth_yoy", "rent_growth_yoy"])
    return out.select("nta_code", "year", "income_growth_yoy", "rent_growth_yoy")


PANEL_GROWTH_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT c.nta_code, c.year,
  c.median_hh_income / nullif(p.median_hh_income, 0) - 1 AS income_growth_yoy,
  c.median_gross_rent / nullif(p.median_gross_rent, 0) - 1 AS rent_growth_yoy
FROM clean c LEFT JOIN clean p ON p.nta_code = c.nta_code AND p.year = c.year - 1"""


def panel_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir).select("nta_code", "year", "borough_name")
    codes = group_codes(p, "borough_name", "borough_code")
    return p.join(codes, "borough_name", "left").select(
        "nta_code", "year", "borough_code",
        F.col("year").isin(list(PANDEMIC_YEARS)).cast("int").alias("covid_year"))


PANEL_IDENTIFIERS_SQL = f"""WITH {CLEAN_PANEL_CTE},
b AS (SELECT borough_name, CAST(row_number() OVER (ORDER BY borough_name) - 1 AS INTEGER) AS borough_code
      FROM (SELECT DISTINCT borough_name FROM clean WHERE borough_name IS NOT NULL))
SELECT nta_code, year, b.borough_code, CAST(CASE WHEN year IN (2020, 2021) THEN 1 ELSE 0 END AS INTEGER) AS covid_year
FROM clean LEFT JOIN b ON clean.borough_name = b.borough_name"""


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.select("nta_code", "year", *[fn().alias(n) for n, fn in DERIVED_EXPRESSIONS.items()])


DERIVED_FEATURES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT nta_code, year, {DERIVED_COLS} FROM clean"""


def approx_borough_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles per borough from a bounded sketch, for panels too big to sort."""
    return prof.approx_quantiles(panel(spark, data_dir), TARGET, "borough_name",
                                 [i / 10 for i in range(1, 10)])
