"""A common interface to the two code hosts, so they can share sync and report logic."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from repolink.errors import InvalidSetting
from repolink.functions.paths import hashed_repo_path
from repolink.functions.scm import GIT, MERCURIAL, tracker_type
from repolink.operators import entitlement
from repolink.scaling import semi_join, union_all
from repolink.settings import SyncSettings
from repolink.sources.named_export import (
    RECORD_COLUMNS,
    get_valid_records,
    parse_export,
)
from repolink.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

_TRACKER_TABLES = ("tracker_projects", "tracker_users", "tracker_roles", "member_roles")


class Forge(ABC):
    """A code host's repositories, along with the tracker data filtered by that host's rules.

    Attributes:
        label: The forge's name in plans, logs and reports.
        family: The repository type whose broken links are pruned by this forge's sync.
        active_only: Whether to exclude locked users and closed projects.
        tables: The snapshot tables required to compute the candidates.
    """

    label: str
    family: str
    active_only: bool
    tables: tuple[str, ...]

    def __init__(self, snapshot: Snapshot, settings: SyncSettings):
        self.snapshot = snapshot
        self.settings = settings

    @property
    @abstractmethod
    def repos(self) -> DataFrame:
        """The name, path and type of each repository."""

    @property
    @abstractmethod
    def owned_repos(self) -> DataFrame:
        """``repos`` with the owner's email, or null if missing."""

    @property
    @abstractmethod
    def policed_repos(self) -> DataFrame:
        """The repositories whose links must point to a project with the same name."""

    @cached_property
    def all_projects(self) -> DataFrame:
        """All tracker projects, with names normalized for comparison."""
        return self._comparable(self.snapshot["tracker_projects"], "name")

    @cached_property
    def projects(self) -> DataFrame:
        """The projects that this forge attaches repositories to."""
        projects = self.all_projects
        return (
            entitlement.filter_active_projects(projects)
            if self.active_only
            else projects
        )

    @cached_property
    def addresses(self) -> DataFrame:
        """The user_id and email of the tracker users who are eligible as owners."""
        users = entitlement.filter_human_users(
            self.snapshot["tracker_users"], self.active_only
        )
        addresses = self._comparable(entitlement.get_default_emails(users), "email")
        return addresses.distinct() if self.settings.ignore_case else addresses

    @cached_property
    def grants(self) -> DataFrame:
        """The email, project name, project_id and role_name of each allowed role assignment."""
        return self._grants(all_members=False)

    @cached_property
    def memberships(self) -> DataFrame:
        """``grants``, plus all other memberships with a null role_name."""
        return self._grants(all_members=True)

    @cached_property
    def candidates(self) -> DataFrame:
        """The name, project_id, path and type of every candidate link."""
        self.snapshot.require(*self.tables)
        return entitlement.find_candidate_pairs(self.owned_repos, self.grants)

    def _grants(self, all_members: bool) -> DataFrame:
        role_holders = entitlement.get_role_holders(
            self.snapshot["member_roles"],
            self.snapshot["tracker_roles"],
            self.settings.roles,
            all_members,
        )
        return entitlement.build_grants_by_email(
            role_holders, self.addresses, self.projects
        )

    def _comparable(self, df: DataFrame, *columns: str) -> DataFrame:
        if not self.settings.ignore_case:
            return df
        return df.withColumns({column: lower(column) for column in columns})


class HashedForge(Forge):
    """A Git host that stores repositories at hashed paths and ignores user and project status."""

    label = "hashed"
    family = GIT
    active_only = False
    tables = (*_TRACKER_TABLES, "hashed_users", "hashed_repos")

    def __init__(self, snapshot: Snapshot, settings: SyncSettings):
        if settings.hashed_root is None:
            raise InvalidSetting("the hashed forge needs the setting hashed_root")
        super().__init__(snapshot, settings)

    @cached_property
    def repos(self) -> DataFrame:
        """The name, path and type of each repository, plus repo_id and the owner's forge user_id."""
        repos = self.snapshot["hashed_repos"].select(
            col("id").alias("repo_id"),
            "name",
            hashed_repo_path(self.settings.hashed_root, col("hashed_path")).alias(
                "path"
            ),
            lit(tracker_type(GIT)).alias("type"),
            "user_id",
        )
        return self._comparable(repos, "name")

    @cached_property
    def owned_repos(self) -> DataFrame:
        repos_with_email = entitlement.join_owner_emails(
            self.repos, self.snapshot["hashed_users"]
        )
        return self._comparable(repos_with_email, "email")

    @property
    def policed_repos(self) -> DataFrame:
        return self.repos

    @cached_property
    def grants(self) -> DataFrame:
        """The allowed role assignments, or no rows if the forge's role table exists but is empty."""
        grants = self._grants(all_members=False)
        forge_roles = self.snapshot.optional("hashed_roles")
        if forge_roles is not None and forge_roles.isEmpty():
            logger.warning(
                "the hashed forge's role table is empty, so nothing is attached"
            )
            return grants.limit(0)
        return grants


class NamedForge(Forge):
    """A Mercurial and Git host that stores repositories by name."""

    label = "named"
    family = MERCURIAL
    active_only = True
    tables = (*_TRACKER_TABLES, "named_export")

    def __init__(
        self,
        snapshot: Snapshot,
        settings: SyncSettings,
        records: DataFrame | None = None,
    ):
        """Pass ``records`` to reuse the export's valid records if they are already parsed."""
        super().__init__(snapshot, settings)
        self._records = records

    @cached_property
    def export(self) -> DataFrame:
        """The parsed lines of the forge's export, including rejected ones."""
        return parse_export(self.snapshot["named_export"])

    @cached_property
    def repos(self) -> DataFrame:
        records = (
            get_valid_records(self.export) if self._records is None else self._records
        )
        return self._comparable(
            records.select(*RECORD_COLUMNS), "name", "email"
        ).distinct()

    @property
    def owned_repos(self) -> DataFrame:
        return self.repos

    @cached_property
    def policed_repos(self) -> DataFrame:
        """The repositories with an active owner and an active same-name project, ignoring roles."""
        return semi_join(
            semi_join(self.repos, self.addresses, "email"), self.projects, "name"
        )


def build_forges(
    snapshot: Snapshot, settings: SyncSettings
) -> tuple[HashedForge, NamedForge]:
    """Build both forges, in the order their syncs run."""
    return HashedForge(snapshot, settings), NamedForge(snapshot, settings)


def union_per_forge(
    forges: tuple[Forge, ...], compute: Callable[[Forge], DataFrame]
) -> DataFrame:
    """Union the result of ``compute`` for each forge, adding a leading ``forge`` column."""
    return union_all(
        compute(forge).select(lit(forge.label).alias("forge"), "*") for forge in forges
    )
