"""Apply hundreds of edit rules to each file without a separate pass per rule.

Every step has a *trigger*: a literal substring that a line must contain for the step to change it.
One pass of an Aho-Corasick automaton finds all triggers in a file, and only their steps run, in
order. Lines changed by a step are rescanned, since an edit can trigger later steps.

This runs in Python, so it only supports patterns with the same semantics in Python and Java.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

EDIT_RESULT_SCHEMA = "struct<text: string, n_blocks: bigint, n_edits: bigint>"

# Regex syntax shared by Python and Java: anchors, and characters or simple character classes with
# optional quantifiers.
_COMMON_ATOM = re.compile(
    r"""[$^] | (?: (?P<plain> [^][\\.^$*+?(){}|\n] | \\[^A-Za-z0-9\n] )
                 | \. | \\[dDsSwW] | \[ \^? (?: \w-\w | [^][\\^&|~-] )+ \] )
               (?P<repeated> (?: [*+?] | \{ \d+ (?:,\d*)? \} ) \?? )?""",
    re.VERBOSE | re.ASCII,
)


class EditStep(NamedTuple):
    """An executable rule. If ``replacement`` is None, it deletes blocks from the whole text."""

    ending: str
    whole_path: bool
    trigger: str
    pattern: str
    replacement: str | None = None
    first_only: bool = False


def extract_trigger(pattern: str) -> str:
    """Return the longest literal that every match contains, or "" if the syntax is unsupported."""
    atoms = list(_COMMON_ATOM.finditer(pattern))
    if "".join(atom[0] for atom in atoms) != pattern:
        return ""
    literal_chars = (
        "" if atom["repeated"] else (atom["plain"] or "")[-1:] for atom in atoms
    )
    return max(
        ("".join(run) for _, run in groupby(literal_chars, bool)), key=len, default=""
    )


def run_triggered(edited: Column, steps: Sequence[EditStep]) -> Column:
    """Apply the steps that match each row's ``path`` to an ``EDIT_RESULT_SCHEMA`` struct."""
    script = TriggeredScript(steps)

    @arrow_udf(EDIT_RESULT_SCHEMA)
    def apply_edits(
        paths: pa.Array, texts: pa.Array, n_blocks: pa.Array, n_edits: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (paths, texts, n_blocks, n_edits))
        )
        result_type = pa.struct(
            {"text": texts.type, "n_blocks": pa.int64(), "n_edits": pa.int64()}
        )
        return pa.array(
            [None if row[1] is None else script.edit(*row) for row in rows], result_type
        )

    # Marking the UDF nondeterministic stops the optimizer from duplicating it into a filter.
    # Passing individual fields makes Spark compute the struct first, which is needed because it
    # can't evaluate a Python UDF with a lambda in its arguments.
    return apply_edits.asNondeterministic()(
        "path", edited["text"], edited["n_blocks"], edited["n_edits"]
    )


class TriggeredScript:
    """Runs edit steps, which must have non-empty triggers. Tasks build the automaton lazily."""

    def __init__(self, steps: Sequence[EditStep]):
        self._steps = steps
        self._regexes = {}
        self._numbers = defaultdict(list)
        for index, step in enumerate(steps):
            self._numbers[step.trigger].append(index)

    def edit(
        self, path: str, text: str, n_blocks: int, n_edits: int
    ) -> tuple[str, int, int]:
        """Apply the steps to a file, and return the edited text and the updated counts."""
        seen = self._set_off_by(text)
        pending = sorted(seen)
        while pending:
            step = self._steps[index := heappop(pending)]
            if not (
                path == step.ending if step.whole_path else path.endswith(step.ending)
            ):
                continue
            if step.replacement is None:
                # Deleting whole lines cannot create a new trigger, so no rescan is needed.
                text, n_deleted = self._compiled(step.pattern).subn("", text)
                n_blocks += n_deleted
                continue
            text, new_lines, n_replaced = self._replace(step, text)
            n_edits += n_replaced
            for triggered_index in self._set_off_by(new_lines) - seen:
                seen.add(triggered_index)
                if triggered_index > index:
                    heappush(pending, triggered_index)
        return text, n_blocks, n_edits

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for trigger in self._numbers:
            automaton.add_word(trigger, trigger)
        automaton.make_automaton()
        return automaton

    def _set_off_by(self, text: str) -> set[int]:
        triggers = {trigger for _, trigger in self._automaton.iter(text)}
        return {index for trigger in triggers for index in self._numbers[trigger]}

    def _compiled(self, pattern: str) -> re.Pattern:
        if pattern not in self._regexes:
            self._regexes[pattern] = re.compile(pattern, re.ASCII)
        return self._regexes[pattern]

    def _replace(self, step: EditStep, text: str) -> tuple[str, str, int]:
        """Edit lines containing the trigger; return the new text, those lines and the edit count."""
        regex = self._compiled(step.pattern)
        template = step.replacement.replace("\\", "\\\\")
        parts, offset, n_replaced = [], 0, 0
        while (trigger_pos := text.find(step.trigger, offset)) >= 0:
            start = text.rfind("\n", 0, trigger_pos) + 1
            stop = text.find("\n", trigger_pos)
            stop = len(text) if stop < 0 else stop
            line, n_line_edits = regex.subn(
                template, text[start:stop], count=step.first_only
            )
            parts += [text[offset:start], line]
            offset = stop
            n_replaced = n_replaced + n_line_edits
        return "".join(parts) + text[offset:], "\n".join(parts[1::2]), n_replaced
