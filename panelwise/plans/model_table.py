"""The table that models are trained on, from a panel that may lack some of its columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.panel import add_derived
from panelwise.operators.preprocess import fit_medians, to_long
from panelwise.operators.relational import select_available, temporal_split
from panelwise.spec import MODEL_FEATURES, TARGET, TRAIN_END, VALIDATION_YEAR


def model_table(panel: DataFrame, wanted: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Usable rows of a clean panel with their split, target and every wanted feature that can be had.

    Composite features whose columns are missing are left out like missing columns, with a warning. Gaps are
    filled with medians over the training rows, after the composite features were computed; a feature
    without any training value keeps its gaps. All other values are as in a table from the whole panel.
    """
    rows = temporal_split(add_derived(panel), TARGET, "year", TRAIN_END, VALIDATION_YEAR)
    table = select_available(rows, ["nta_code", "year", "split", TARGET, *wanted])
    features = [c for c in table.columns[4:]]
    cells = to_long(table, ["split"], features)
    fills = {r["feature"]: r["fill"] for r in fit_medians(cells, F.col("split") == "train").collect()}  # one row for each feature
    types = dict(table.dtypes)
    return table.select(*table.columns[:4], *[
        F.coalesce(F.col(f), F.lit(fills.get(f)).cast(types[f])).alias(f) for f in features])
