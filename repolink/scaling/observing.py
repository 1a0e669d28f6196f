"""Collect metrics during a write, so that reading them afterwards triggers no extra Spark job."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from repolink.scaling.scratch import materialize

# Aggregate expressions over all rows, keyed by metric name.
Metrics = Mapping[str, Column]


class MeasuredRows(NamedTuple):
    """Materialized ``rows`` and the metric ``values`` computed over them."""

    rows: DataFrame
    values: dict[str, Any]


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame], metrics: Metrics
) -> MeasuredRows:
    """Collect metrics while ``write_fn`` writes the rows and reads them back.

    The metrics are observed in the write stage, where Spark counts only one attempt of each task.
    """
    observation = Observation()
    materialized = write_fn(rows.observe(observation, *_alias_metrics(metrics)))
    return MeasuredRows(materialized, observation.get)


def compute_metrics(materialized: DataFrame, metrics: Metrics) -> MeasuredRows:
    """Compute metrics over already materialized rows. This triggers a Spark job."""
    return MeasuredRows(
        materialized, materialized.agg(*_alias_metrics(metrics)).first().asDict()
    )


def materialize_measured(
    rows: DataFrame, purpose: str, **metrics: Column
) -> MeasuredRows:
    """Materialize the rows and collect metrics during the write."""
    return write_with_metrics(
        rows, lambda observed: materialize(observed, purpose), metrics
    )


def materialize_counted(
    rows: DataFrame, purpose: str, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize the rows and count those that satisfy ``condition``."""
    materialized, values = materialize_measured(
        rows, purpose, n=count_if(lit(condition))
    )
    return materialized, values["n"]


def _alias_metrics(metrics: Metrics) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]
