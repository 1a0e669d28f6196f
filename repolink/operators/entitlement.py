"""Authorization rules for attaching repositories to projects.

The tracker and the forges share no ids. A repository belongs to a project if their names match
and the repository's owner, matched by email address, has an allowed role in the project.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lower,
    sort_array,
    trim,
)

from repolink.functions.paths import non_empty
from repolink.scaling import materialize, salted_join, skew_join

STATUS_ACTIVE = 1


def filter_human_users(users: DataFrame, active_only: bool = False) -> DataFrame:
    """Keep human tracker accounts, excluding groups and the anonymous user."""
    human_users = users.filter(col("type") == "User")
    return (
        human_users.filter(col("status") == STATUS_ACTIVE)
        if active_only
        else human_users
    )


def extract_default_addresses(emails: Column) -> Column:
    """Return the distinct, non-empty addresses marked as default in a user's email array."""
    defaults = F.filter(
        emails, lambda entry: entry["is_default"] & (entry["address"] != "")
    )
    return array_distinct(defaults["address"])


def get_default_emails(users: DataFrame) -> DataFrame:
    """Return one row per user_id and default ``email``."""
    email = explode(extract_default_addresses(col("emails")))
    return users.select(col("id").alias("user_id"), email.alias("email"))


def normalize_email(address: Column) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return non_empty(lower(trim(address)))


def get_all_emails(users: DataFrame) -> DataFrame:
    """Return the user_id and normalized ``email`` of every address, without deduplicating."""
    emails = users.select(
        col("id").alias("user_id"), explode("emails.address").alias("email")
    )
    return emails.withColumn("email", normalize_email(col("email"))).dropna(
        subset="email"
    )


def filter_active_projects(projects: DataFrame) -> DataFrame:
    """Keep projects that are neither closed nor archived."""
    return projects.filter(col("status") == STATUS_ACTIVE)


def get_project_names(projects: DataFrame) -> DataFrame:
    """Return the project_id and name of each project."""
    return projects.select(col("id").alias("project_id"), "name")


def filter_allowed_roles(roles: DataFrame, allowed_names: Sequence[str]) -> DataFrame:
    """Return the role_id and role_name of the roles on the allow-list."""
    allowed_roles = roles.filter(col("name").isin(list(allowed_names)))
    return allowed_roles.select(
        col("id").alias("role_id"), col("name").alias("role_name")
    )


def get_role_holders(
    member_roles: DataFrame,
    roles: DataFrame,
    allowed_names: Sequence[str],
    all_members: bool = False,
) -> DataFrame:
    """Return the user_id, project_id and role_name of each membership with an allowed role.

    Rows are not deduplicated. With ``all_members``, other memberships are kept with a null
    role_name.
    """
    how = "left" if all_members else "inner"
    memberships = member_roles.join(
        filter_allowed_roles(roles, allowed_names), "role_id", how
    )
    return memberships.select("user_id", "project_id", "role_name")


def authorized_pairs(role_holders: DataFrame) -> DataFrame:
    """Return one row per user and project with sorted ``role_names``, bounded by the allow-list."""
    role_names = array_join(sort_array(collect_set("role_name")), ",")
    return role_holders.groupBy("user_id", "project_id").agg(
        role_names.alias("role_names")
    )


def join_owner_emails(repos: DataFrame, forge_users: DataFrame) -> DataFrame:
    """Replace each repository's forge user_id with that user's ``email``, or null if missing."""
    emails = forge_users.select(col("id").alias("user_id"), "email")
    return skew_join(repos, emails, "user_id", "left").drop("user_id")


def resolve_owners(repos: DataFrame, user_emails: DataFrame) -> DataFrame:
    """Return one row per repository path, owner email and matching tracker user_id."""
    return salted_join(repos.select("path", "email").distinct(), user_emails, "email")


def match_projects(repos: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each repository's path and name with the count and minimum id of same-name projects."""
    projects_by_name = projects.groupBy("name").agg(
        count("*").alias("n_projects"), F.min("id").alias("first_project_id")
    )
    matched = skew_join(
        repos.select("path", "name").distinct(), projects_by_name, "name", "left"
    )
    return matched.fillna(0, "n_projects").select("path", *projects_by_name.columns)


def build_grants_by_email(
    role_holders: DataFrame, user_emails: DataFrame, projects: DataFrame
) -> DataFrame:
    """Denormalize role assignments to email, (project) name, project_id and role_name.

    This lets repositories join to projects on the composite key (email, name). Either key alone
    would cause a join explosion: every project named "sandbox" with every such repository, or a
    bot account's projects with all of its repositories.
    """
    project_roles = skew_join(role_holders, get_project_names(projects), "project_id")
    return skew_join(project_roles, user_emails, "user_id").select(
        "email", "name", "project_id", "role_name"
    )


def find_candidate_pairs(repos: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct (name, project_id, path, type) rows allowed by the owners' roles."""
    distinct_grants = materialize(
        grants.select("email", "name", "project_id").distinct(), "entitled"
    )
    pairs = salted_join(repos, distinct_grants, ["email", "name"])
    return pairs.select("name", "project_id", "path", "type").distinct()
