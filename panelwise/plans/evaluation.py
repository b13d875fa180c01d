"""Splitting, imputation, folds, a one-feature baseline model and its diagnostics.

The baseline (least squares of the target on one feature, and the exact
attributions of an additive linear model) has a closed form, so every job
downstream of it (metrics, residual tests, importance rankings) can be checked
exactly against reference SQL; the tree models feed the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import DERIVED_EXPRESSIONS
from panelwise.functions.stats import ols_intercept, ols_slope
from panelwise.operators import importance as imp
from panelwise.operators import metrics as met
from panelwise.operators import profile as prof
from panelwise.operators.folds import expanding_folds as make_folds
from panelwise.operators.preprocess import fit_medians, fit_scaler, standardize, to_long
from panelwise.operators.relational import features_in_both, features_only_in
from panelwise.operators.spatial import morans_i as morans_i_of
from panelwise.operators.spatial import morans_permutation_test as permutation_test
from panelwise.operators.spatial import spatial_weights as weights_of
from panelwise.plans.common import panel, split_panel
from panelwise.plans.profile import histogram_sql as prof_histogram_sql
from panelwise.plans.sql_common import CLEAN_PANEL_CTE, SPLIT_CTE
from panelwise.sources.readers import read_table
from panelwise.spec import MODEL_FEATURES, SEED, TARGET

BASELINE_FEATURE = "rent_burden_30plus_pct"
FOCUS_GROUP = "Bronx"


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_panel(spark, data_dir, derived=False).select("nta_code", "year", "split")


TEMPORAL_SPLIT_SQL = f"WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE} SELECT nta_code, year, split FROM split"


def feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows in long form: (nta_code, year, split, borough, target, feature, value)."""
    rows = split_panel(spark, data_dir)
    return to_long(rows, ["nta_code", "year"], MODEL_FEATURES,
                   extra=["split", "borough_name", TARGET])


def imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = feature_cells(spark, data_dir)
    medians = fit_medians(cells, F.col("split") == "train")
    return cells.join(F.broadcast(medians), "feature").select(
        "nta_code", "year", "split", "borough_name", TARGET, "feature",
        F.coalesce(F.col("value"), F.col("fill")).alias("value"),
        F.col("value").isNull().alias("imputed"))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features with NULLs filled by medians learned on the training split only."""
    return imputed_cells(spark, data_dir).select("nta_code", "year", "feature", "value", "imputed")


_LONG_FEATURES = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)
LONG_CTE = f"""long AS (SELECT * FROM (SELECT nta_code AS k_nta, year AS k_year, split, borough_name, {TARGET} AS target,
  {_LONG_FEATURES} FROM split) UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(MODEL_FEATURES)}))),
med AS (SELECT feature, median(value) AS m FROM long WHERE split = 'train' AND value IS NOT NULL GROUP BY feature),
imp AS (SELECT k_nta AS nta_code, k_year AS year, split, borough_name, target, long.feature, coalesce(value, m) AS value,
               value IS NULL AS imputed FROM long JOIN med ON long.feature = med.feature)"""

MEDIAN_IMPUTATION_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {LONG_CTE}
SELECT nta_code, year, feature, value, imputed FROM imp"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = imputed_cells(spark, data_dir)
    scaler = fit_scaler(cells, F.col("split") == "train")
    return standardize(cells, scaler).select("nta_code", "year", "feature", "z")


STANDARDIZE_FEATURES_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {LONG_CTE},
sc AS (SELECT feature, avg(value) AS mu, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS sd
       FROM imp WHERE split = 'train' GROUP BY feature)
SELECT nta_code, year, imp.feature, (value - mu) / sd AS z FROM imp JOIN sc ON imp.feature = sc.feature"""


def folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rows = split_panel(spark, data_dir, derived=False).select("nta_code", "year")
    return make_folds(rows, ["year", "nta_code"], k)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over usable rows ordered by year, then neighbourhood."""
    return folds(spark, data_dir).select("fold", "nta_code", "year", "role")


EXPANDING_FOLDS_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE},
p AS (SELECT nta_code, year, row_number() OVER (ORDER BY year, nta_code) - 1 AS pos, count(*) OVER () AS n FROM split),
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
r AS (SELECT fold, nta_code, year,
        CASE WHEN pos < n - (5 - fold) * (n // 6) THEN 'train'
             WHEN pos < n - (4 - fold) * (n // 6) THEN 'test' END AS role FROM p, f)
SELECT * FROM r WHERE role IS NOT NULL"""


def _fit_line(rows: DataFrame, y: str, x: str) -> tuple[float | None, float | None]:
    fit = rows.agg(ols_slope(y, x).alias("s"), ols_intercept(y, x).alias("i")).first()
    return fit["s"], fit["i"]


def standin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-feature least-squares baseline fitted on the training split, scored on every row."""
    rows = split_panel(spark, data_dir, derived=False)
    slope, intercept = _fit_line(rows.where(F.col("split") == "train"), TARGET, BASELINE_FEATURE)
    pred = (F.lit(intercept) + F.lit(slope) * F.col(BASELINE_FEATURE)) if slope is not None \
        else F.lit(None)
    out = rows.select("nta_code", "year", "split", "borough_name", F.col(TARGET).alias("actual"),
                      pred.cast("double").alias("prediction"))
    return out.withColumn("residual", F.col("actual") - F.col("prediction"))


PRED_CTE = f"""fit AS (SELECT regr_slope({TARGET}, {BASELINE_FEATURE}) AS b, regr_intercept({TARGET}, {BASELINE_FEATURE}) AS a
        FROM split WHERE split = 'train'),
pred AS (SELECT nta_code, year, split, borough_name, {TARGET} AS actual, a + b * {BASELINE_FEATURE} AS prediction,
                {TARGET} - (a + b * {BASELINE_FEATURE}) AS residual FROM split, fit)"""

STANDIN_PREDICTIONS_SQL = f"WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE} SELECT * FROM pred"


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.regression_metrics(standin_predictions(spark, data_dir), by=["split"])


def _metrics_sql(source: str, by: str) -> str:
    return f"""SELECT {by}, count(*) AS n,
  CASE WHEN var_pop(actual) * count(*) = 0 THEN NULL
       ELSE 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2,
  sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(abs(actual - prediction)) AS mae
FROM {source} WHERE prediction IS NOT NULL GROUP BY {by}"""


REGRESSION_METRICS_SQL = f"WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE} {_metrics_sql('pred', 'split')}"


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin_predictions(spark, data_dir).where(
        (F.col("split") == "test") & F.col("prediction").isNotNull())


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.residual_diagnostics(test_predictions(spark, data_dir))


RESIDUAL_DIAGNOSTICS_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE}
SELECT count(*) AS n, avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
  least(min(actual), min(prediction)) AS low, greatest(max(actual), max(prediction)) AS high
FROM pred WHERE split = 'test' AND prediction IS NOT NULL"""


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 45) -> DataFrame:
    return prof.histogram(test_predictions(spark, data_dir), "residual", bins)


RESIDUAL_HISTOGRAM_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE},
tres AS (SELECT residual FROM pred WHERE split = 'test' AND prediction IS NOT NULL),
{prof_histogram_sql('tres', 'residual')}"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: refit the baseline on the fold's train rows and score its test rows."""
    f = folds(spark, data_dir)
    values = panel(spark, data_dir).select("nta_code", "year", TARGET, BASELINE_FEATURE)
    rows = f.join(values, ["nta_code", "year"])
    fits = rows.where(F.col("role") == "train").groupBy("fold").agg(
        ols_slope(TARGET, BASELINE_FEATURE).alias("_b"), ols_intercept(TARGET, BASELINE_FEATURE).alias("_a"))
    test = rows.where((F.col("role") == "test") & F.col(BASELINE_FEATURE).isNotNull()).join(
        F.broadcast(fits), "fold").select(
        "fold", F.col(TARGET).alias("actual"),
        (F.col("_a") + F.col("_b") * F.col(BASELINE_FEATURE)).alias("prediction"))
    m = met.regression_metrics(test, by=["fold"])
    return m.select("fold", F.col("n").alias("n_test"), "r2", "rmse")


FOLD_ROWS_CTE = f"""p AS (SELECT nta_code, year, row_number() OVER (ORDER BY year, nta_code) - 1 AS pos, count(*) OVER () AS n FROM split),
fr AS (SELECT CAST(range AS INTEGER) AS fold, nta_code, year,
        CASE WHEN pos < n - (5 - range) * (n // 6) THEN 'train'
             WHEN pos < n - (4 - range) * (n // 6) THEN 'test' END AS role FROM p, range(5)),
rows AS (SELECT fold, role, s.{TARGET} AS y, s.{BASELINE_FEATURE} AS x FROM fr JOIN split s
         ON fr.nta_code = s.nta_code AND fr.year = s.year WHERE role IS NOT NULL),
fits AS (SELECT fold, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM rows WHERE role = 'train' GROUP BY fold),
fp AS (SELECT rows.fold, y AS actual, a + b * x AS prediction FROM rows JOIN fits ON rows.fold = fits.fold
       WHERE role = 'test' AND x IS NOT NULL),
fm AS ({_metrics_sql('fp', 'fold')})"""

FOLD_METRICS_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {FOLD_ROWS_CTE}
SELECT fold, n AS n_test, r2, rmse FROM fm"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = fold_metrics(spark, data_dir).withColumn("model", F.lit("standin"))
    return met.cv_summary(fm)


CV_SUMMARY_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {FOLD_ROWS_CTE}
SELECT 'standin' AS model, avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std, avg(rmse) AS rmse_mean,
       stddev_pop(rmse) AS rmse_std FROM fm"""


def borough_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = standin_predictions(spark, data_dir).where(F.col("split") == "test")
    return met.group_residuals(rows, "borough_name")


BOROUGH_RESIDUALS_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE}
SELECT borough_name, count(*) AS n, avg(residual) AS mean_residual,
  CASE WHEN avg(residual) < 0 THEN 'over-predicts' ELSE 'under-predicts' END AS bias
FROM pred WHERE split = 'test' AND residual IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name"""


def spatial_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    units = borough_residuals(spark, data_dir)
    return weights_of(read_table(spark, data_dir, "borough_adjacency"), units, "borough_name")


SPATIAL_WEIGHTS_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE},
u AS (SELECT DISTINCT borough_name FROM pred WHERE split = 'test' AND residual IS NOT NULL AND borough_name IS NOT NULL),
e AS (SELECT DISTINCT src, dst FROM borough_adjacency WHERE src IN (SELECT * FROM u) AND dst IN (SELECT * FROM u))
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM e"""


def morans_i(spark: SparkSession, data_dir: str) -> DataFrame:
    values = borough_residuals(spark, data_dir)
    w = spatial_weights(spark, data_dir)
    return morans_i_of(values, w, "borough_name", "mean_residual")


MORANS_I_SQL = f"""WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {PRED_CTE},
v AS (SELECT borough_name, avg(residual) AS v FROM pred
      WHERE split = 'test' AND residual IS NOT NULL AND borough_name IS NOT NULL GROUP BY borough_name),
z AS (SELECT borough_name, v - (SELECT avg(v) FROM v) AS z FROM v),
e AS (SELECT DISTINCT src, dst FROM borough_adjacency WHERE src IN (SELECT borough_name FROM v) AND dst IN (SELECT borough_name FROM v)),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM e),
s AS (SELECT sum(w * a.z * b.z) AS num, sum(w) AS sw FROM w JOIN z a ON a.borough_name = w.src JOIN z b ON b.borough_name = w.dst),
i AS (SELECT CAST((SELECT count(*) FROM v) AS INTEGER) AS n,
        (SELECT count(*) FROM v) * coalesce(num, 0) / (coalesce(sw, 0) * (SELECT sum(z * z) FROM z) + 1e-12) AS morans_i FROM s)
SELECT n, morans_i, -1.0 / (n - 1) AS expected, morans_i + 1.0 / (n - 1) AS deviation,
  CASE WHEN morans_i > -1.0 / (n - 1) THEN 'positive' ELSE 'negative' END AS direction FROM i"""


def morans_permutation_test(spark: SparkSession, data_dir: str, n_perm: int = 9999) -> DataFrame:
    values = borough_residuals(spark, data_dir)
    w = spatial_weights(spark, data_dir)
    return permutation_test(values, w, "borough_name", "mean_residual", n_perm, SEED)


# --- attributions of the additive baseline and their rankings -----------------------------------

def standin_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of a per-feature linear model: slope_j * (x_j - training mean_j).

    slope_j is the least-squares slope of the target on imputed feature j over
    the training rows (0 for a constant feature); rows are the test split.
    """
    cells = imputed_cells(spark, data_dir)
    fits = cells.where(F.col("split") == "train").groupBy("feature").agg(
        F.coalesce(ols_slope(TARGET, "value"), F.lit(0.0)).alias("_b"), F.avg("value").alias("_m"))
    test = cells.where(F.col("split") == "test").join(F.broadcast(fits), "feature")
    return test.select("nta_code", "year", "borough_name", "feature",
                       (F.col("_b") * (F.col("value") - F.col("_m"))).alias("attribution"))


ATTR_CTE = f"""fits AS (SELECT feature, coalesce(CASE WHEN regr_sxx(target, value) = 0 THEN NULL
                              ELSE regr_sxy(target, value) / regr_sxx(target, value) END, 0) AS b,
               avg(value) AS m FROM imp WHERE split = 'train' GROUP BY feature),
attr AS (SELECT nta_code, year, borough_name, imp.feature, b * (value - m) AS attribution
         FROM imp JOIN fits ON imp.feature = fits.feature WHERE split = 'test'),
g AS (SELECT feature, avg(abs(attribution)) AS mean_abs, avg(attribution) AS mean_signed,
             CAST(row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature) AS INTEGER) AS rank
      FROM attr GROUP BY feature),
bi AS (SELECT borough_name, feature, avg(abs(attribution)) AS mean_abs, count(*) AS n_rows,
              CAST(row_number() OVER (PARTITION BY borough_name ORDER BY avg(abs(attribution)) DESC, feature) AS INTEGER) AS rank
       FROM attr WHERE borough_name IS NOT NULL GROUP BY borough_name, feature),
sa AS (SELECT feature FROM g WHERE rank <= 10),
sb AS (SELECT feature FROM bi WHERE borough_name = 'Bronx' AND rank <= 10)"""

_ATTR_PREFIX = f"WITH {CLEAN_PANEL_CTE}, {SPLIT_CTE}, {LONG_CTE}, {ATTR_CTE}"

STANDIN_ATTRIBUTIONS_SQL = f"{_ATTR_PREFIX} SELECT * FROM attr"


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.global_importance(standin_attributions(spark, data_dir), 15)


GLOBAL_IMPORTANCE_SQL = f"""{_ATTR_PREFIX}
SELECT rank, feature, mean_abs, mean_signed, CASE WHEN mean_signed >= 0 THEN '+' ELSE '-' END AS direction
FROM g WHERE rank <= 15"""


def borough_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.group_importance(standin_attributions(spark, data_dir), "borough_name", 3)


BOROUGH_IMPORTANCE_SQL = f"""{_ATTR_PREFIX}
SELECT borough_name, rank, feature, mean_abs, n_rows FROM bi WHERE rank <= 3"""


def importance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.importance_overlap(borough_importance(spark, data_dir), "borough_name")


IMPORTANCE_OVERLAP_SQL = f"""{_ATTR_PREFIX}
SELECT feature, count(DISTINCT borough_name) AS n_boroughs,
  array_to_string(list_sort(list(borough_name || '(#' || rank || ')')), ', ') AS ranks
FROM bi WHERE rank <= 3 GROUP BY feature"""


def top_features_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_importance(spark, data_dir).select("feature").distinct()


TOP_FEATURES_UNION_SQL = f"{_ATTR_PREFIX} SELECT DISTINCT feature FROM bi WHERE rank <= 3"


def _top_sets(spark: SparkSession, data_dir: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    attr = standin_attributions(spark, data_dir)
    a = imp.feature_ranking(attr).where(F.col("rank") <= k).select("feature")
    b = imp.feature_ranking(attr.where(F.col("borough_name") == FOCUS_GROUP)).where(
        F.col("rank") <= k).select("feature")
    return a, b


def top_features_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _top_sets(spark, data_dir)
    return features_in_both(a, b)


TOP_FEATURES_SHARED_SQL = f"{_ATTR_PREFIX} SELECT feature FROM sa INTERSECT SELECT feature FROM sb"


def top_features_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _top_sets(spark, data_dir)
    return features_only_in(a, b).withColumn("side", F.lit("global_only")).unionByName(
        features_only_in(b, a).withColumn("side", F.lit("borough_only")))


TOP_FEATURES_EXCLUSIVE_SQL = f"""{_ATTR_PREFIX}
SELECT feature, 'global_only' AS side FROM (SELECT feature FROM sa EXCEPT SELECT feature FROM sb)
UNION ALL SELECT feature, 'borough_only' AS side FROM (SELECT feature FROM sb EXCEPT SELECT feature FROM sa)"""


def importance_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    attr = standin_attributions(spark, data_dir)
    return imp.rank_correlation(imp.feature_ranking(attr),
                                imp.feature_ranking(attr.where(F.col("borough_name") == FOCUS_GROUP)))


def importance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the two top-ten sets, the rank correlation and a verdict.

    Both rankings come from one attribution table and meet in a single
    aggregation, so the attributions are computed once.
    """
    attr = standin_attributions(spark, data_dir)
    agreement = imp.ranking_agreement(
        imp.feature_ranking(attr), imp.feature_ranking(attr.where(F.col("borough_name") == FOCUS_GROUP)), 10)
    verdict = F.when((F.col("rho") >= 0.85) & (F.col("overlap") >= 8), F.lit("consistent")).when(
        F.col("rho") >= 0.70, F.lit("moderate")).otherwise(F.lit("divergent"))
    return agreement.select("overlap", F.col("a_only").alias("global_only"),
                            F.col("b_only").alias("borough_only"), "rho", verdict.alias("verdict"))


IMPORTANCE_CONSISTENCY_SQL = f"""{_ATTR_PREFIX},
r AS (SELECT corr(CAST(b.rank AS DOUBLE), CAST(g.rank AS DOUBLE)) AS rho
      FROM g JOIN bi b ON b.feature = g.feature AND b.borough_name = 'Bronx'),
c AS (SELECT (SELECT count(*) FROM (SELECT feature FROM sa INTERSECT SELECT feature FROM sb)) AS overlap,
             (SELECT count(*) FROM (SELECT feature FROM sa EXCEPT SELECT feature FROM sb)) AS global_only,
             (SELECT count(*) FROM (SELECT feature FROM sb EXCEPT SELECT feature FROM sa)) AS borough_only)
SELECT overlap, global_only, borough_only, rho,
  CASE WHEN rho >= 0.85 AND overlap >= 8 THEN 'consistent' WHEN rho >= 0.70 THEN 'moderate'
       ELSE 'divergent' END AS verdict
FROM c, r"""
