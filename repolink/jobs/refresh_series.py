"""Refreshes that commit sequentially to one stored root, even when they run concurrently."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from repolink.errors import InvalidSetting
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.workspace import Run
from repolink.operators.releases import get_latest_releases_per_period
from repolink.scaling import materialize, union_all
from repolink.settings import DocSettings
from repolink.sources.snapshot import Snapshot


def refresh_current_root(
    run: Run, snapshot: Snapshot, settings: DocSettings, max_attempts: int = 3
) -> DocRefresh:
    """Refresh the latest committed root, retrying from the start on commit conflicts."""

    def refresh_once(attempt: Run) -> DocRefresh:
        refresh = DocRefresh(attempt, attempt.carry_over(snapshot), settings)
        refresh.finish()
        return refresh

    return run.until_committed(refresh_once, max_attempts)


class RefreshBackfill:
    """Backfill missed nightly runs with one refresh per cutoff, using the tags seen before it.

    A final refresh uses all tags. The backfill starts from the workspace's root, or from the
    snapshot's documentation if there is none. Rerunning an interrupted backfill completes the
    remaining refreshes. Tags are read and ranked once for all refreshes and retries.
    """

    def __init__(
        self,
        run: Run,
        snapshot: Snapshot,
        settings: DocSettings,
        cutoffs: Sequence[datetime],
    ):
        if any(cutoff.tzinfo is None for cutoff in cutoffs) or sorted(cutoffs) != list(
            cutoffs
        ):
            raise InvalidSetting(
                "cutoffs must ascend, and each must name its time zone"
            )
        self._run, self._settings = run, settings
        tags = snapshot["repo_tags"]
        if cutoffs:
            tags = materialize(
                get_latest_releases_per_period(tags, cutoffs), "releases"
            )
        tags_per_cutoff = [tags.filter(col("seen_at") < cutoff) for cutoff in cutoffs]
        self._nights = [
            snapshot.replacing(repo_tags=tags_df)
            for tags_df in (*tags_per_cutoff, tags)
        ]
        if run.workspace.docs.latest() is None:
            run.workspace.docs.take_in(run.id, snapshot)

    def plan(self, number: int) -> DataFrame:
        """Start refresh ``number`` (1-based) on the current root and return its stored plan."""
        run, snapshot = self._night(number)
        return DocRefresh(run, run.carry_over(snapshot), self._settings).plan

    def finish(self, number: int) -> DataFrame:
        """Commit a refresh and return its outcomes, with its number in the ``run`` column."""
        refresh = refresh_current_root(*self._night(number), self._settings)
        return refresh.outcomes().select(lit(number).alias("run"), "*")

    def finish_all(self) -> DataFrame:
        """Commit all refreshes in order and return the union of their outcomes."""
        return union_all([self.finish(index + 1) for index in range(len(self._nights))])

    def _night(self, number: int) -> tuple[Run, Snapshot]:
        return (
            Run(self._run.workspace, f"{self._run.id}-{number}"),
            self._nights[number - 1],
        )
