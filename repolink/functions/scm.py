"""Helpers for the repository (SCM) type names used by the tracker and the forges."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from repolink.functions.paths import without_trailing_slashes

GIT = "Git"
MERCURIAL = "Mercurial"
MERCURIAL_STORE = "/.hg"


def tracker_type(family: str) -> str:
    """Return the tracker's current type name for an SCM family. Legacy links lack the prefix."""
    return f"Repository::{family}"


def is_scm_family(link_type: Column, *families: str) -> Column:
    """Return whether a link's type matches one of ``families``, with or without the prefix."""
    return link_type.isin(*families, *map(tracker_type, families))


def get_scm_family(link_type: Column) -> Column:
    """Return ``Git`` or ``Mercurial`` for a link type, or null for any other type."""
    return when(is_scm_family(link_type, GIT), GIT).when(
        is_scm_family(link_type, MERCURIAL), MERCURIAL
    )


def scm_type(scm_code: Column) -> Column:
    """Map the named forge's SCM code to the tracker's type. Unknown codes pass through."""
    return (
        when(scm_code == "hg", tracker_type(MERCURIAL))
        .when(scm_code == "git", tracker_type(GIT))
        .otherwise(scm_code)
    )


def store_directory(link_type: Column, path: Column) -> Column:
    """Return the directory that must exist for a repository to be readable.

    The result is null for an empty path and for types that can't be checked.
    """
    repo_dir = without_trailing_slashes(path)
    return when(is_scm_family(link_type, GIT), repo_dir).when(
        is_scm_family(link_type, MERCURIAL), concat(repo_dir, lit(MERCURIAL_STORE))
    )
