"""Utilities that keep task sizes bounded under data skew."""

from repolink.scaling.concurrency import side_by_side
from repolink.scaling.joins import (
    anti_join,
    prefilter,
    salted_join,
    semi_join,
    skew_join,
    sparse_anti_join,
    sparse_semi_join,
    union_all,
    with_match_flag,
)
from repolink.scaling.observing import materialize_counted, materialize_measured
from repolink.scaling.ranking import with_position
from repolink.scaling.scratch import materialize, scratch_path, scratch_scope
from repolink.scaling.shipping import ship_package

# Approximate limit on the rows a sequential algorithm may hold in memory in one task.
TASK_ROWS = 200_000

__all__ = [
    "TASK_ROWS",
    "anti_join",
    "materialize",
    "materialize_counted",
    "materialize_measured",
    "prefilter",
    "salted_join",
    "scratch_path",
    "scratch_scope",
    "semi_join",
    "ship_package",
    "side_by_side",
    "skew_join",
    "sparse_anti_join",
    "sparse_semi_join",
    "union_all",
    "with_match_flag",
    "with_position",
]
