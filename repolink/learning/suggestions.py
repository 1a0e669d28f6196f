"""Learn from existing links which project a hashed-forge repository belongs to.

Each repository gets a few *candidate* projects with three features: how the project name relates
to the repository name (``relation``), the owner's affiliation with the project (``tie``), and the
number of equivalent projects (``rivals``). The model is the hit rate of each feature combination
against existing links, and a repository's suggestion is its highest-scoring candidate.

Equivalent projects would get the same score, so they are deduplicated up front to the lowest id
and a count. This keeps common names and bot owners from multiplying the candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log2,
    lower,
    min_by,
    regexp_replace,
    struct,
    when,
)

from repolink.functions.paths import non_empty
from repolink.operators.entitlement import (
    get_all_emails,
    normalize_email,
    get_project_names,
    get_role_holders,
)
from repolink.operators.forges import HashedForge
from repolink.operators.links import explode_link_paths
from repolink.operators.similarity import find_similar_names
from repolink.scaling import (
    materialize,
    salted_join,
    semi_join,
    skew_join,
    union_all,
    with_match_flag,
)

FEATURES = ("relation", "tie", "rivals")
MODEL = "relation string, tie string, rivals bigint, n_leads bigint, n_hits bigint"

# Name relations, from strongest to weakest. A fuzzy match is "outmatched" if another project
# matches exactly. An unrelated project name is "spoken_for" if it is similar to the name of
# another repository.
RELATIONS = (
    "same",
    "respelled",
    "extended",
    "mistyped",
    "unrelated",
    "outmatched",
    "spoken_for",
)

_HOLDOUT_MODULUS = 5


def get_labelled_pairs(forge: HashedForge) -> DataFrame:
    """Return the linked (repo_id, project_id) pairs whose project exists.

    A fifth of the repositories are flagged ``held_out``. ``trains`` flags the pairs backed by a
    link that references no held-out repository through either of its paths.
    """
    link_paths = explode_link_paths(forge.snapshot["repo_links"])
    link_paths = skew_join(
        link_paths, get_project_names(forge.all_projects), "project_id", "left_semi"
    )
    pairs = skew_join(
        link_paths, forge.repos.select("repo_id", "path"), "path"
    ).withColumn("held_out", col("repo_id") % _HOLDOUT_MODULUS == 0)
    return (
        with_match_flag(pairs, pairs.filter("held_out"), "link_id", "tainted")
        .groupBy("repo_id", "project_id", "held_out")
        .agg(bool_or(~col("tainted")).alias("trains"))
    )


def generate_candidates(forge: HashedForge) -> DataFrame:
    """Return the repo_id, project_id and ``FEATURES`` of each candidate, without using links."""
    repos = forge.owned_repos.select(
        "repo_id",
        col("name").alias("repo_name"),
        normalize_email(col("email")).alias("email"),
    )
    projects = get_project_names(forge.all_projects)
    name_matches = materialize(_match_similar_names(forge.repos, projects), "names")
    affiliations = materialize(_get_owner_affiliations(forge, projects), "ties")

    unaffiliated = _deduplicate_projects(projects, "name").withColumn(
        "tie", lit("none")
    )
    by_name = salted_join(repos, name_matches, "repo_name")
    # A renamed project keeps its members, but its name no longer matches any repository.
    by_owner = with_match_flag(
        affiliations, name_matches, "name", "resembled"
    ).withColumn(
        "relation", when(col("resembled"), "spoken_for").otherwise("unrelated")
    )
    candidates = union_all(
        [
            skew_join(
                by_name,
                _deduplicate_projects(affiliations, "email", "name", "tie"),
                ["email", "name"],
            ),
            skew_join(by_name, unaffiliated, "name"),
            skew_join(
                repos,
                _deduplicate_projects(by_owner, "email", "tie", "relation"),
                "email",
            ),
        ]
    )
    sort_key = struct(_relation_rank(col("relation")), col("tie") == "none", *FEATURES)
    best_per_pair = candidates.groupBy("repo_id", "project_id").agg(
        F.min(sort_key).alias("lead")
    )
    return best_per_pair.select(
        "repo_id", "project_id", *(f"lead.{name}" for name in FEATURES)
    )


def train(candidates: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Count the candidates and hits per feature combination for the training repositories."""
    training_pairs = labelled_pairs.filter("trains")
    with_hits = with_match_flag(
        semi_join(candidates, training_pairs, "repo_id"),
        training_pairs,
        ["repo_id", "project_id"],
        "hit",
    )
    return with_hits.groupBy(*FEATURES).agg(
        count("*").alias("n_leads"), count_if("hit").alias("n_hits")
    )


def suggest_projects(
    repos: DataFrame, candidates: DataFrame, model: DataFrame
) -> DataFrame:
    """Return each repo_id's best project_id and ``score`` (0 to 1); null without a candidate."""
    # Smooth with a prior worth one observation, so rare feature combinations rank sensibly.
    prior = 1 / (col("rivals") * (1 + _relation_rank(col("relation"))))
    score = (col("n_hits") + prior) / (col("n_leads") + 1)
    scored = candidates.join(model, list(FEATURES), "left").fillna(
        0, ["n_leads", "n_hits"]
    )
    top_candidate = F.min(struct(-score, "project_id", score.alias("score"))).alias(
        "choice"
    )
    best_per_repo = (
        scored.groupBy("repo_id").agg(top_candidate).select("repo_id", "choice.*")
    )
    return repos.join(best_per_repo, "repo_id", "left").select(
        "repo_id", "project_id", "score"
    )


def held_out_hit_rates(
    forge: HashedForge, suggestions: DataFrame, labelled_pairs: DataFrame
) -> DataFrame:
    """Return the held-out hit rates of the model and of an exact name match baseline."""
    projects_by_name = _deduplicate_projects(
        get_project_names(forge.all_projects), "name"
    )
    by_exact_name = skew_join(forge.repos, projects_by_name, "name", "left")
    predictions_by_method = {"model": suggestions, "exact_name": by_exact_name}
    predictions = union_all(
        df.select(lit(method).alias("method"), "repo_id", "project_id")
        for method, df in predictions_by_method.items()
    )
    held_out_pairs = labelled_pairs.filter("held_out")
    with_hits = with_match_flag(
        semi_join(predictions, held_out_pairs, "repo_id"),
        held_out_pairs,
        ["repo_id", "project_id"],
        "hit",
    )
    return with_hits.groupBy("method").agg(
        count("*").alias("n_repos"), avg(col("hit").cast("int")).alias("hit_rate")
    )


def _match_similar_names(repos: DataFrame, projects: DataFrame) -> DataFrame:
    """Return similar pairs of repo_name and project ``name``, with their strongest ``relation``."""
    repo_name = col("repo_name")
    project_names = projects.select("name").distinct()
    repo_names = repos.select(col("name").alias("repo_name")).distinct()
    exact_matches = repo_names.join(project_names, repo_name == col("name"))
    normalized_names = project_names.withColumn("letters", _normalize_name(col("name")))

    def join_on_normalized_name(text: Column) -> DataFrame:
        return salted_join(
            repo_names.withColumn("letters", _normalize_name(text)),
            normalized_names,
            "letters",
        )

    last_word_or_number = r"[^\p{L}\p{M}\p{N}][\p{L}\p{M}]++\z|\p{N}++\z"
    matches_by_relation = {
        "same": exact_matches,
        "respelled": join_on_normalized_name(repo_name),
        "extended": join_on_normalized_name(
            regexp_replace(repo_name, last_word_or_number, "")
        ),
        "mistyped": find_similar_names(repos, projects).withColumnRenamed(
            "project_name", "name"
        ),
    }
    best_per_pair = (
        union_all(
            pairs.withColumn("relation", lit(name))
            for name, pairs in matches_by_relation.items()
        )
        .groupBy("repo_name", "name")
        .agg(min_by("relation", _relation_rank(col("relation"))).alias("relation"))
    )
    is_outmatched = col("has_match") & (repo_name != col("name"))
    relation = (
        when(is_outmatched, "outmatched").otherwise(col("relation")).alias("relation")
    )
    flagged = with_match_flag(best_per_pair, exact_matches, "repo_name", "has_match")
    return flagged.select("repo_name", "name", relation)


def _get_owner_affiliations(forge: HashedForge, projects: DataFrame) -> DataFrame:
    """Return each normalized email, project_id and name with a ``tie`` of leader or member."""
    snapshot = forge.snapshot
    members = get_role_holders(
        snapshot["member_roles"],
        snapshot["tracker_roles"],
        forge.settings.roles,
        all_members=True,
    )
    affiliation = when(bool_or(isnotnull("role_name")), "leader").otherwise("member")
    member_emails = skew_join(
        members, get_all_emails(snapshot["tracker_users"]).distinct(), "user_id"
    )
    affiliations = member_emails.groupBy("email", "project_id").agg(
        affiliation.alias("tie")
    )
    return skew_join(affiliations, projects, "project_id")


def _deduplicate_projects(projects: DataFrame, *keys: str) -> DataFrame:
    """Keep the lowest project_id per key; ``rivals`` is the count rounded up to a power of two."""
    bucketed_count = (
        F.pow(lit(2), ceil(log2(count("*")))).cast("bigint").alias("rivals")
    )
    return projects.groupBy(*keys).agg(
        F.min("project_id").alias("project_id"), bucketed_count
    )


def _normalize_name(name: Column) -> Column:
    return non_empty(regexp_replace(lower(name), r"[^\p{L}\p{N}]", ""))


def _relation_rank(relation: Column) -> Column:
    return array_position(lit(list(RELATIONS)), relation)
