"""Find the rows of a snapshot that the syncs would silently skip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit

from repolink.operators.entitlement import extract_default_addresses, filter_human_users
from repolink.scaling import skew_join, union_all
from repolink.sources.snapshot import Snapshot


def find_violations(snapshot: Snapshot) -> DataFrame:
    """Find dangling foreign keys and unusable emails, one row per ``rule`` and ``subject_id``."""

    def find_orphans(
        df: DataFrame, id_col: str, foreign_key: str, parent_table: str
    ) -> DataFrame:
        references = df.select(
            col(id_col).alias("subject_id"), col(foreign_key).alias("id")
        )
        return skew_join(references, snapshot[parent_table], "id", "left_anti")

    members = snapshot["member_roles"]
    members_with_role = members.dropna(subset="role_id")
    users = filter_human_users(snapshot["tracker_users"]).withColumnRenamed(
        "id", "subject_id"
    )
    n_addresses = coalesce(array_size(extract_default_addresses(col("emails"))), lit(0))
    violations_by_rule = {
        "link_project": find_orphans(
            snapshot["repo_links"], "id", "project_id", "tracker_projects"
        ),
        "member_user": find_orphans(members, "member_id", "user_id", "tracker_users"),
        "member_project": find_orphans(
            members, "member_id", "project_id", "tracker_projects"
        ),
        "member_role": find_orphans(
            members_with_role, "member_id", "role_id", "tracker_roles"
        ),
        "repo_owner": find_orphans(
            snapshot["hashed_repos"], "id", "user_id", "hashed_users"
        ),
        "no_default_address": users.filter(n_addresses == 0),
        "several_default_addresses": users.filter(n_addresses > 1),
    }
    return union_all(
        df.select(lit(rule).alias("rule"), "subject_id")
        for rule, df in violations_by_rule.items()
    ).distinct()
