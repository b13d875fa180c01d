"""Comparing published figures with what later or other sources give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.plans.common import panel
from panelwise.plans.sources import ROLLUP_MEASURES, TRACT_ROLLUP_SQL, tract_rollup
from panelwise.plans.sql_common import CLEAN_PANEL_CTE
from panelwise.sources.readers import read_table

KEYS = ["nta_code", "year"]


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure of the published panel beside the one rolled up from the survey.

    Neighbourhood-years of either side appear with all measures. They are joined once, and only then does each
    measure become a row.
    """
    sides = [rows.select(*KEYS, F.struct(*ROLLUP_MEASURES).alias(name))
             for name, rows in (("published", panel(spark, data_dir)), ("rebuilt", tract_rollup(spark, data_dir)))]
    both = sides[0].join(sides[1], KEYS, "full")
    presence = F.when(F.col("rebuilt").isNull(), "published_only").when(F.col("published").isNull(), "rebuilt_only").otherwise("both")
    rows = both.select(*KEYS, presence.alias("presence"), F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"published.{m}").alias("published"), F.col(f"rebuilt.{m}").alias("rebuilt")) for m in ROLLUP_MEASURES])))
    return rows.select(*KEYS, "measure", "presence", "published", "rebuilt", (F.col("rebuilt") - F.col("published")).alias("difference"))


PANEL_RECONCILIATION_SQL = f"""WITH {CLEAN_PANEL_CTE}, rolled AS ({TRACT_ROLLUP_SQL}),
m AS (SELECT unnest({ROLLUP_MEASURES}) AS measure),
p AS (FROM (SELECT nta_code, year, {", ".join(ROLLUP_MEASURES)} FROM clean)
      UNPIVOT INCLUDE NULLS (published FOR measure IN ({", ".join(ROLLUP_MEASURES)}))),
r AS (FROM (SELECT nta_code, year, {", ".join(ROLLUP_MEASURES)} FROM rolled)
      UNPIVOT INCLUDE NULLS (rebuilt FOR measure IN ({", ".join(ROLLUP_MEASURES)})))
SELECT coalesce(p.nta_code, r.nta_code) AS nta_code, coalesce(p.year, r.year) AS year, coalesce(p.measure, r.measure) AS measure,
  CASE WHEN r.nta_code IS NULL THEN 'published_only' WHEN p.nta_code IS NULL THEN 'rebuilt_only' ELSE 'both' END AS presence,
  published, rebuilt, rebuilt - published AS difference
FROM p FULL JOIN r ON p.nta_code = r.nta_code AND p.year = r.year AND p.measure = r.measure"""


def filing_restatement(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """How far late and re-sent filings move the count of residential filings per neighbourhood-year.

    One aggregation finds the first delivery and the latest version of every filing; both then count where they
    belong, which may be different neighbourhoods or years.
    """
    filing = F.struct("nta_code", F.year("filed_at").alias("year"), "residential", "filed_at", "ingested_at")
    rows = read_table(spark, data_dir, "eviction_filings").groupBy("filing_id").agg(
        F.min_by(filing, "ingested_at").alias("first"), F.max_by(filing, "ingested_at").alias("latest"))
    late = F.unix_micros("first.ingested_at") - F.unix_micros("first.filed_at") > days * 86_400_000_000

    def counted(name: str, first: int, is_late: F.Column, latest: int) -> F.Column:
        return F.struct(F.col(f"{name}.nta_code").alias("nta_code"), F.col(f"{name}.year").alias("year"),
                        F.col(f"{name}.residential").alias("residential"), F.lit(first).alias("first"), is_late.cast("int").alias("late"),
                        F.lit(latest).alias("latest"))

    each = rows.select(F.inline(F.array(counted("first", 1, late, 0), counted("latest", 0, F.lit(0), 1))))
    counts = each.where(F.col("residential") & F.col("nta_code").isNotNull()).groupBy(*KEYS).agg(
        F.sum("first").alias("first_filings"), F.sum("late").alias("late_filings"), F.sum("latest").alias("latest_filings"))
    change = F.col("latest_filings") - F.col("first_filings")
    return counts.select("*", change.alias("resend_change"), (F.col("late_filings") + change).alias("restatement"))


FILING_RESTATEMENT_SQL = """WITH v AS (SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY ingested_at) AS up,
  row_number() OVER (PARTITION BY filing_id ORDER BY ingested_at DESC) AS down FROM eviction_filings),
c AS (SELECT nta_code, CAST(year(filed_at) AS INTEGER) AS year, count(*) FILTER (WHERE up = 1) AS first_filings,
  count(*) FILTER (WHERE up = 1 AND epoch_us(ingested_at) - epoch_us(filed_at) > 365 * 86400000000) AS late_filings,
  count(*) FILTER (WHERE down = 1) AS latest_filings
  FROM v WHERE residential AND nta_code IS NOT NULL AND (up = 1 OR down = 1) GROUP BY ALL)
SELECT *, latest_filings - first_filings AS resend_change, late_filings + latest_filings - first_filings AS restatement FROM c"""
