"""Report on accounts that share email addresses, which makes repository ownership ambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl

from repolink.operators.components import find_connected_groups
from repolink.operators.entitlement import (
    get_all_emails,
    normalize_email,
    join_owner_emails,
)
from repolink.scaling import TASK_ROWS, skew_join, union_all


def identity_groups(
    users: DataFrame,
    forge_users: DataFrame,
    repos: DataFrame,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Group tracker users connected by shared emails, returning each user's group and its size.

    ``n_repos`` counts the hashed forge's repositories owned by any email address in the group.
    """
    components = find_connected_groups(
        get_all_emails(users).withColumnRenamed("user_id", "node"), task_rows
    )
    members = (
        users.select(col("id").alias("node"))
        .join(components.nodes, "node", "left")
        .select(
            col("node").alias("user_id"), coalesce("group_id", "node").alias("group_id")
        )
    )
    owners = join_owner_emails(repos.groupBy("user_id").count(), forge_users)
    owners = owners.withColumn("email", normalize_email(col("email")))
    repo_counts = skew_join(owners, components.keys, "email")
    group_sizes = (
        union_all([members, repo_counts])
        .groupBy("group_id")
        .agg(
            count("user_id").alias("n_users"),
            F.sum(nvl("count", lit(0))).alias("n_repos"),
        )
    )
    return skew_join(members, group_sizes, "group_id").select(
        "user_id", *group_sizes.columns
    )
