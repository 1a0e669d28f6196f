"""A compact representation of link candidates that avoids a Cartesian product.

An owner with a thousand projects called "sandbox" and a thousand repositories of that name
produces a million candidate pairs. But those repositories are interchangeable: a project eligible
for one is eligible for all. They form a *pool*, and each project has one *claim* on it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_distinct, to_json, when

from repolink.operators.forges import Forge, union_per_forge
from repolink.scaling import materialize, semi_join, skew_join


@dataclass(frozen=True)
class CandidatePools:
    """Link candidates, defined as the join of ``claims`` and ``repos`` on pool and name.

    Attributes:
        repos: The repositories, each with its ``pool``. A path belongs to exactly one pool.
            ``shares_path`` flags a path that is also listed under another name.
        claims: One row per pool, name and project_id, with the ``roles`` that authorize it.
            ``type`` is set only where it depends on which of a path's owners is authorized.
    """

    repos: DataFrame
    claims: DataFrame

    def claimed_repos(self) -> DataFrame:
        """Return the repositories that at least one project has a claim on."""
        return semi_join(self.repos, self.claims, ["pool", "name"])

    def sized_claims(self) -> DataFrame:
        """Return the claims with their pool's ``n_paths`` and minimum path, ``first_path``."""
        pool_sizes = self.repos.groupBy("pool").agg(
            count_distinct("path").alias("n_paths"), F.min("path").alias("first_path")
        )
        return skew_join(self.claims, pool_sizes, "pool")


def build_candidate_pools(
    repos: DataFrame,
    grants: DataFrame,
    owner: tuple[str, ...] = ("email",),
    apart_by: tuple[str, ...] = (),
) -> CandidatePools:
    """Group repositories into pools by owner and name, and find each pool's eligible projects.

    Args:
        repos: The name, path, type and owner of each repository.
        grants: An owner, project name, project_id and role_name for each allowed role held.
        owner: The columns that identify an owner in both tables.
        apart_by: Columns in both tables that partition the pools. They are kept in the claims.
    """
    join_keys = [*apart_by, *owner, "name"]
    path_keys = [*apart_by, "path"]
    owned_repos = repos.dropna(subset=join_keys)
    group_key = to_json(array(*join_keys))
    path_flags = owned_repos.groupBy(*path_keys).agg(
        (F.min(group_key) != F.max(group_key)).alias("listed_twice"),
        (F.min("name") != F.max("name")).alias("shares_path"),
    )
    # A path with several owners or names is not interchangeable, so it gets its own pool.
    pool_key = when(col("listed_twice"), to_json(array(*path_keys))).otherwise(
        group_key
    )
    pooled_repos = materialize(
        skew_join(owned_repos, path_flags, path_keys).withColumn("pool", pool_key),
        "pools",
    )

    type_for_owner = when(col("listed_twice"), col("type")).alias("type")
    pool_owners = pooled_repos.select("pool", *join_keys, type_for_owner).distinct()
    claims = (
        skew_join(grants, pool_owners, join_keys)
        .groupBy(*apart_by, "pool", "name", "project_id")
        .agg(F.min("type").alias("type"), collect_set("role_name").alias("roles"))
    )
    return CandidatePools(pooled_repos, materialize(claims, "claims"))


def build_combined_pools(forges: tuple[Forge, ...]) -> CandidatePools:
    """Build one set of pools across forges, treating equal paths as the same repository."""
    return build_candidate_pools(*_union_forge_inputs(forges), owner=("forge", "email"))


def build_pools_by_forge(forges: tuple[Forge, ...]) -> CandidatePools:
    """Build separate pools for each forge; each claim includes its ``forge``."""
    return build_candidate_pools(*_union_forge_inputs(forges), apart_by=("forge",))


def _union_forge_inputs(forges: tuple[Forge, ...]) -> tuple[DataFrame, DataFrame]:
    repos = union_per_forge(forges, lambda forge: forge.owned_repos)
    return repos, union_per_forge(forges, lambda forge: forge.grants)
