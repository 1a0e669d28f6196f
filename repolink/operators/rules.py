"""Apply site-configured text edit rules, which can be changed without modifying the code.

Short rule sequences are folded over each text in the JVM. Long sequences use an automaton to
select the rules that can match. In both cases the query plan references the text only once,
regardless of the number of rules.
"""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    isnotnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from repolink.errors import InvalidSetting
from repolink.functions import text as edit
from repolink.functions.charsets import decode_utf8
from repolink.operators.rule_automaton import (
    EDIT_RESULT_SCHEMA,
    EditStep,
    run_triggered,
    extract_trigger,
)
from repolink.scaling import materialize, ship_package

# Minimum number of consecutive rules for the automaton to outweigh its Python overhead.
_LONG_SERIES = 16
# Maximum number of rules the driver holds and sends at once. More rules require extra passes.
_RULES_PER_PASS = 50_000
_STEPS_SCHEMA = (
    "array<struct<ending: string, whole_path: boolean, trigger: string, pattern: string, "
    "replacement: string, first_only: boolean>>"
)


@dataclass(frozen=True)
class Rule:
    """A regex replacement applied to each line of the matching files.

    Attributes:
        ending: Path suffix that selects the files to edit.
        pattern: Java regular expression, matched against each line without its line feed.
        replacement: Literal replacement text. ``$`` and backslashes have no special meaning.
        first_only: Whether to replace only the first match on each line.
        whole_path: Whether ``ending`` must match the entire path.
    """

    ending: str
    pattern: str
    replacement: str
    first_only: bool = False
    whole_path: bool = False

    def __post_init__(self) -> None:
        values = self.ending, self.pattern, self.replacement
        if not all(isinstance(value, str) for value in values) or not self.pattern:
            raise InvalidSetting(
                f"a rule needs an ending, a pattern and a replacement: {self}"
            )

    def step(self) -> EditStep:
        scope = (self.ending, bool(self.whole_path))
        trigger = extract_trigger(self.pattern)
        return EditStep(
            *scope, trigger, self.pattern, self.replacement, bool(self.first_only)
        )


@dataclass(frozen=True)
class BlockDeletion:
    """A rule that deletes from each line equal to ``first_line`` through the next ``last_line``.

    An unterminated block extends to the end of the file. Files are selected as in ``Rule``.
    """

    ending: str
    first_line: str
    last_line: str
    whole_path: bool = False

    def __post_init__(self) -> None:
        values = self.ending, self.first_line, self.last_line
        if not all(isinstance(value, str) for value in values) or "\n" in "".join(
            values[1:]
        ):
            raise InvalidSetting(
                f"a block deletion needs an ending and two single lines: {self}"
            )

    def step(self) -> EditStep:
        pattern = edit.block_pattern(self.first_line, self.last_line)
        return EditStep(self.ending, bool(self.whole_path), self.first_line, pattern)


Edit = Rule | BlockDeletion


def matches_any_rule(rules: Iterable[Edit]) -> Column:
    """Return a predicate that is true if any rule applies to the row's ``path``."""
    scopes = {(rule.ending, rule.whole_path) for rule in rules}
    path = col("path")
    conditions = [
        path == suffix if exact else path.endswith(suffix)
        for suffix, exact in sorted(scopes)
    ]
    # Combine pairwise to keep the expression tree shallow, even with hundreds of conditions.
    while len(conditions) > 1:
        conditions = [reduce(or_, pair) for pair in batched(conditions, 2)]
    return conditions[0] if conditions else lit(False)


def validate_rules(spark: SparkSession, rules: Iterable[Edit]) -> None:
    """Raise ``InvalidSetting`` if a pattern fails to compile, even if it applies to no file."""
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for pattern in {rule.pattern for rule in rules if isinstance(rule, Rule)}:
        try:
            compile_pattern(pattern)
        except PySparkException as error:
            raise InvalidSetting(f"{pattern!r} is no regular expression") from error


def rewrite_text(files: DataFrame, rules: Sequence[Edit]) -> DataFrame:
    """Run ``edit_files`` on the files whose path matches at least one rule."""
    return edit_files(files.filter(matches_any_rule(rules)), rules)


def edit_files(files: DataFrame, rules: Iterable[Edit]) -> DataFrame:
    """Decode ``content`` and apply the rules. Null or non-UTF-8 content yields null results."""
    return apply_rules(files.withColumn("text", decode_utf8(col("content"))), rules)


def apply_rules(rows: DataFrame, rules: Iterable[Edit]) -> DataFrame:
    """Apply the rules that match each row's ``path`` to its ``text``, sequentially.

    Adds ``n_blocks`` (number of deleted blocks) and ``n_edits`` (number of replacements).
    """
    edited = col("_edited")
    initial_state = struct("text", lit(0), lit(0)).cast(EDIT_RESULT_SCHEMA)
    rows = rows.withColumn("_edited", when(isnotnull("text"), initial_state)).drop(
        "text"
    )
    for batch_index, rule_batch in enumerate(batched(rules, _RULES_PER_PASS)):
        validate_rules(rows.sparkSession, rule_batch)
        if batch_index:
            rows = materialize(rows, "edited")
        for use_automaton, steps in _group_steps_by_trigger(
            [rule.step() for rule in rule_batch]
        ):
            if use_automaton:
                ship_package(rows.sparkSession)
            rows = rows.withColumn(
                "_edited",
                (run_triggered if use_automaton else _apply_steps)(edited, steps),
            )
    result_columns = {name: edited[name] for name in ("text", "n_blocks", "n_edits")}
    return rows.withColumns(result_columns).drop("_edited")


def _group_steps_by_trigger(steps: list[EditStep]) -> list[tuple[bool, list[EditStep]]]:
    """Split steps into consecutive groups, flagging long runs with triggers for the automaton."""
    step_runs = [
        list(run) for _, run in groupby(steps, lambda step: bool(step.trigger))
    ]
    groups = groupby(
        step_runs, lambda run: bool(run[0].trigger) and len(run) >= _LONG_SERIES
    )
    return [
        (use_automaton, [step for run in runs for step in run])
        for use_automaton, runs in groups
    ]


def _apply_steps(edited: Column, steps: list[EditStep]) -> Column:
    def apply_step(state: Column, step: Column) -> Column:
        text = state["text"]
        path = col("path")
        suffix = step["ending"]
        pattern = step["pattern"]
        replacement = step["replacement"]
        first_only = step["first_only"]
        deleted = struct(
            regexp_replace(text, pattern, lit("")),
            state["n_blocks"] + regexp_count(text, pattern),
            state["n_edits"],
        )
        replaced = struct(
            edit.replace_in_lines(text, pattern, replacement, first_only),
            state["n_blocks"],
            state["n_edits"] + edit.count_in_lines(text, pattern, first_only),
        )
        path_matches = when(step["whole_path"], path == suffix).otherwise(
            path.endswith(suffix)
        )
        updated = when(
            replacement.isNull(), deleted.cast(EDIT_RESULT_SCHEMA)
        ).otherwise(replaced.cast(EDIT_RESULT_SCHEMA))
        return when(path_matches & text.contains(step["trigger"]), updated).otherwise(
            state
        )

    steps_array = from_json(
        lit(json.dumps([step._asdict() for step in steps])), _STEPS_SCHEMA
    )
    return aggregate(steps_array, edited, apply_step)
