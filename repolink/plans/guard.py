"""Count planned actions to guard against mass deletion, e.g. after a truncated export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from repolink.plans.docs import DOC_ACTIONS, PURGE
from repolink.plans.links import LINK_REASONS
from repolink.scaling import union_all


def count_sync_actions(
    plan: DataFrame, links: DataFrame, max_fraction: float
) -> DataFrame:
    """Run ``count_actions`` on a link plan, by reason, relative to all existing links."""
    actions = plan.select(col("reason").alias("action"))
    return count_actions(
        actions, links, LINK_REASONS, ("broken", "mislinked"), max_fraction
    )


def count_refresh_actions(
    plan: DataFrame, published: DataFrame, max_fraction: float
) -> DataFrame:
    """Run ``count_actions`` on a documentation plan, relative to all published entries."""
    return count_actions(plan, published, DOC_ACTIONS, (PURGE,), max_fraction)


def count_actions(
    plan: DataFrame,
    existing: DataFrame,
    actions: Sequence[str],
    delete_actions: Sequence[str],
    max_fraction: float,
) -> DataFrame:
    """Return one row per action with its count ``n`` and the run's delete_fraction and refused flag.

    Args:
        plan: One row per planned step, with an ``action`` column.
        existing: One row per record that could be deleted.
        actions: Actions to report, including those with a count of zero.
        delete_actions: Actions that count as deletions.
        max_fraction: Maximum fraction of the existing records that may be deleted.
    """
    action = col("action")
    combined = union_all(
        [plan.select("action"), existing.select(lit(1).alias("in_stock"))]
    )
    delete_fraction = try_divide(
        count_if(action.isin(*delete_actions)), F.count("in_stock")
    )
    counts = [
        struct(lit(name).alias("action"), count.alias("n"))
        for name, count in build_count_metrics("action", actions).items()
    ]
    totals = combined.agg(
        array(*counts).alias("counts"),
        coalesce(delete_fraction, lit(0.0)).alias("delete_fraction"),
    )
    exceeds_limit = col("delete_fraction") > max_fraction
    return totals.select(
        inline("counts"), "delete_fraction", exceeds_limit.alias("refused")
    )


def build_count_metrics(column: str, values: Sequence[str]) -> dict[str, Column]:
    """Return a row count metric per value of ``column``. Jobs collect these when writing a plan."""
    return {value: count_if(col(column) == value) for value in values}
