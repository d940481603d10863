"""The versioned weight history (append-only; the highest config_id is active)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.operators.scoring import full_weights
from arrears.sources.warehouse import CONFIG, CONFIG_SCHEMA, Warehouse


def _row(config_id: int, weights: Mapping[str, float], applied_by: str, description: str,
         when: dt.datetime) -> tuple:
    w = full_weights(weights)
    return (config_id, when.replace(tzinfo=None), *[float(w[k]) for k in S.WEIGHT_NAMES],
            applied_by, description)


def config_history(wh: Warehouse) -> DataFrame:
    if not wh.exists(CONFIG):
        return wh.spark.createDataFrame([], CONFIG_SCHEMA)
    return wh.table(CONFIG)


def seed_config(wh: Warehouse, when: dt.datetime) -> bool:
    """Write version 1 with the default weights when the history is empty."""
    if not config_history(wh).isEmpty():
        return False
    row = _row(1, S.DEFAULT_WEIGHTS, S.SEED_APPLIED_BY, S.SEED_DESCRIPTION, when)
    wh.append(CONFIG, wh.spark.createDataFrame([row], CONFIG_SCHEMA))
    return True


def active_config(wh: Warehouse) -> tuple[int, dict[str, float]]:
    """config_id and weights of the highest version; no version is an error."""
    rows = config_history(wh).orderBy(F.col("config_id").desc()).limit(1).collect()
    if not rows:
        raise LookupError("no scoring configuration has been recorded")
    row = rows[0]
    return int(row["config_id"]), {k: float(row[S.WEIGHT_COLUMNS[k]]) for k in S.WEIGHT_NAMES}


def append_config(wh: Warehouse, weights: Mapping[str, float], applied_by: str,
                  description: str, when: dt.datetime) -> int:
    """Record a new version (highest id + 1) and return its id."""
    top = config_history(wh).agg(F.max("config_id")).collect()[0][0]
    new_id = int(top or 0) + 1
    wh.append(CONFIG, wh.spark.createDataFrame(
        [_row(new_id, weights, applied_by, description, when)], CONFIG_SCHEMA))
    return new_id
