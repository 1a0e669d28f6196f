"""Settings for the link syncs and the documentation refresh."""

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, field

from repolink.errors import InvalidSetting
from repolink.functions.charsets import get_high_byte_chars
from repolink.operators.doc_text import (
    SITE_SETTINGS,
    STANDARD_DELETIONS,
    STANDARD_RULES,
)
from repolink.operators.rules import BlockDeletion, Edit

DEFAULT_DELETE_LIMIT = 0.2


def role_list(text: str) -> tuple[str, ...]:
    """Parse a whitespace-separated allow-list into distinct role names."""
    return tuple(dict.fromkeys(text.split()))


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise InvalidSetting(f"{name} must lie between 0 and 1, not {value}")


@dataclass(frozen=True)
class SyncSettings:
    """Settings that control what a link sync may attach and delete.

    Attributes:
        roles: Tracker roles that authorize a user to attach a repository to a project.
        hashed_root: Storage root of the hashed forge. The named forge exports its own.
        ignore_case: Compare names and addresses as a case-insensitive database would.
        require_present: Attach only repositories that exist in storage. Otherwise, a link
            to a missing repository is deleted and recreated on every run.
        max_delete_fraction: Reject a run that would delete more than this fraction of all links.
    """

    roles: tuple[str, ...]
    hashed_root: str | None = None
    ignore_case: bool = False
    require_present: bool = False
    max_delete_fraction: float = DEFAULT_DELETE_LIMIT

    def __post_init__(self) -> None:
        if isinstance(self.roles, str) or not self.roles:
            raise InvalidSetting(
                "roles must be a non-empty sequence of names; see role_list()"
            )
        _validate_fraction("max_delete_fraction", self.max_delete_fraction)


@dataclass(frozen=True)
class DocSettings:
    """Settings that control which projects get documentation and how their text is processed.

    Attributes:
        module: The tracker module that enables documentation for a project.
        fallback_charsets: Charsets to try, in order, on source files that are not UTF-8.
        escape_html: Escape markup in READMEs. Enable it unless all authors are trusted.
        max_purge_fraction: Reject a run that would purge more than this fraction of published entries.
        rules: Edits applied to generated files, in order. Files that a build doesn't use are
            skipped: the config and stylesheet of a manifest build, and print files without a PDF.
        overrides: Values that override the matching keys in each tool config.
        block_deletions: Blocks to delete after ``rules`` are applied.
        decode_wide: Also decode UTF-16 and UTF-32 sources, which are otherwise treated as binary.
        infer_charsets: Choose a fallback charset based on the letters used in UTF-8 sources,
            rather than by list order. All fallback charsets must then be single-byte.
    """

    module: str
    fallback_charsets: tuple[str, ...] = ("windows-1251",)
    escape_html: bool = False
    max_purge_fraction: float = DEFAULT_DELETE_LIMIT
    rules: tuple[Edit, ...] = STANDARD_RULES
    overrides: Mapping[str, str] = field(default_factory=SITE_SETTINGS.copy)
    block_deletions: tuple[BlockDeletion, ...] = STANDARD_DELETIONS
    decode_wide: bool = False
    infer_charsets: bool = False

    def __post_init__(self) -> None:
        _validate_fraction("max_purge_fraction", self.max_purge_fraction)
        for charset in self.fallback_charsets:
            try:
                codecs.lookup(charset)
            except LookupError:
                raise InvalidSetting(f"unknown charset {charset!r}") from None
            if self.infer_charsets:
                get_high_byte_chars(charset)

    @property
    def script(self) -> tuple[Edit, ...]:
        """All edits to generated files, in the order they are applied."""
        return (*self.rules, *self.block_deletions)


# Default site settings for the predefined queries.
STANDARD_SYNC = SyncSettings(
    roles=role_list("Ответственный Менеджер Major Manager Responsible"),
    hashed_root="/g",
)
STANDARD_DOCS = DocSettings(module="embedded")
