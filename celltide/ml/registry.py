"""Persistence of fitted models and their evaluation metrics in the warehouse."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel

from celltide.functions.clock import utc_now
from celltide.operators.layout import create_literal_df
from celltide.schemas import MODEL_METRICS
from celltide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Metric:
    """A model evaluation metric and the settings that produced it."""

    metric: str
    value: float | None
    settings: Mapping[str, object] = field(default_factory=dict)


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: Sequence[Metric]
) -> None:
    """Save a model, overwriting any previous one, and append its metrics to ``model_metrics``."""
    model.write().overwrite().save(warehouse.path("models", name))
    rows = [
        {**vars(m), "model": name, "settings": json.dumps(m.settings)} for m in metrics
    ]
    metrics_df = create_literal_df(warehouse.spark, MODEL_METRICS.schema, rows)
    warehouse.table(MODEL_METRICS).create().append(
        metrics_df.withColumn("trained_at", utc_now())
    )
    for row in rows:
        logger.info("%(model)s: %(metric)s = %(value)s with %(settings)s", row)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(warehouse.path("models", name))
