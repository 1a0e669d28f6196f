"""Tests for site-defined edit rules."""

import re
from dataclasses import replace
from random import Random
from unittest.mock import patch

import pytest

from repolink.errors import InvalidSetting
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.queries import TRIAL_DOCS, prepare_docs
from repolink.jobs.workspace import Run
from repolink.operators import doc_text, rules
from repolink.operators.queries import run_edit_script
from repolink.operators.rule_automaton import TriggeredScript, extract_trigger
from repolink.operators.rules import BlockDeletion, Rule, rewrite_text
from tests.support import assert_rows, create_df, get_physical_plan
from tests.worked_docs import build_doc_tables, tree

RULES = [
    Rule(".a", r"(?<!\w)a\.b(?!\w)", "$1\\"),
    Rule("", r"(b|😀)\1", "\\$\n", first_only=True),
    Rule(".a", r"\s+$|[^ab]a", "_"),
    Rule("x.b", "^", "> ", first_only=True, whole_path=True),
    Rule(".b", "a.*", "", first_only=True),
]


def reference_apply_rules(script, path, text):
    """Apply each rule in order, line by line, as a pure-Python reference implementation."""
    n_blocks = n_edits = 0
    for rule in script:
        if not (path == rule.ending if rule.whole_path else path.endswith(rule.ending)):
            continue
        lines = re.findall(r"(?=[\s\S])(.*)(\n?)", text)
        text = ""
        in_block = False
        for line, newline in lines:
            if isinstance(rule, Rule):
                replacement = rule.replacement.replace("\\", "\\\\")
                limit = int(rule.first_only)
                line, count = re.subn(
                    f"(?a){rule.pattern}", replacement, line, count=limit
                )
                text = text + line + newline
                n_edits = n_edits + count
            elif in_block:
                in_block = line != rule.last_line
            elif line == rule.first_line:
                in_block, n_blocks = True, n_blocks + 1
            else:
                text += line + newline
    return path, text, n_blocks, n_edits


def edited(spark, script, files):
    input_df = create_df(
        spark, [(path, text.encode()) for path, text in files], "doc_files"
    )
    return rules.edit_files(input_df.repartition(4), script).drop("content")


def test_rules_match_reference_implementation(spark):
    rng = Random(6)
    script = [*RULES, BlockDeletion(".a", "b", "b"), BlockDeletion(".b", "", "")]
    tokens = ["a.b", *"abb😀é \n\n\r$"]
    paths = ["x.a", "x.b", "y/x.b"]
    files = [
        (rng.choice(paths), "".join(rng.choices(tokens, k=n % 12))) for n in range(600)
    ]
    assert_rows(
        edited(spark, script, files),
        [reference_apply_rules(script, *file) for file in files],
    )


@pytest.mark.parametrize(
    ("limit", "value", "uses_python"),
    [
        ("_LONG_SERIES", 16, True),
        ("_LONG_SERIES", 999, False),
        ("_RULES_PER_PASS", 200, True),
    ],
)
def test_500_chained_rules_match_reference_implementation(
    spark, limit, value, uses_python
):
    rng = Random(7)

    def random_text(length, alphabet="abc😀 $\\(\r"):
        return "".join(rng.choices(alphabet, k=length))

    def random_rule(index):
        suffix = rng.choice([".a", "b", ""])
        word = re.escape(random_text(rng.randint(2, 3)))
        if index % 25 == 0:
            return BlockDeletion(suffix, random_text(1), random_text(1))
        templates = ["{}"] * 5 + [
            "^{}",
            "{}$",
            "{}.",
            r"\w+?{}",
            "{}[^a-b ]{{1,2}}",
            r"\s*{}",
        ]
        pattern = (
            f"{word}|(a)b" if index % 120 == 7 else rng.choice(templates).format(word)
        )
        return Rule(
            suffix,
            pattern,
            random_text(rng.randint(0, 3), "abc😀 $\\(\n"),
            rng.random() < 0.3,
        )

    script = list(map(random_rule, range(500)))
    files = [
        (rng.choice(["x.a", "x.b"]), random_text(n % 60, "abc😀 $\\(\r\n\n"))
        for n in range(200)
    ]
    with patch.object(rules, limit, value):
        result_df = edited(spark, script, files)
    assert_rows(
        result_df.filter("n_edits >= 0"),
        [reference_apply_rules(script, *file) for file in files],
    )
    assert ("ArrowEvalPython" in get_physical_plan(result_df)) == uses_python


def test_only_triggered_rules_are_evaluated():
    script = TriggeredScript(
        [Rule("", f"<{n}>", f"<{n * 3}>").step() for n in range(500)]
    )
    with patch.object(script, "_replace", wraps=script._replace) as replace_spy:
        assert script.edit("x", "a\n<50> <499>\nb", 0, 0) == (
            "a\n<1350> <1497>\nb",
            0,
            4,
        )
    assert replace_spy.call_count == 4


def test_trigger_is_extracted_only_from_python_compatible_patterns():
    triggers = {r"ab?cd\(+e": "cd", r"^a.\\b c[x-z]*$": r"\b c", "[0-9]+": ""}
    triggers |= dict.fromkeys(
        ["ab|c", r"\Qa.b", "(?i)ab", r"ab\b", "ab[c&&d]", "abc++"], ""
    )
    assert {pattern: extract_trigger(pattern) for pattern in triggers} == triggers


def test_unterminated_regex_quote_works_for_first_and_all_matches(spark):
    script = [Rule("x", r"\Qa.b", "_", first_only=True), Rule("y", r"\Qa.b", "_")]
    result_df = edited(spark, script, [(path, "a-b a.b a.b") for path in "xy"])
    assert_rows(result_df, [("x", "a-b _ a.b", 0, 1), ("y", "a-b _ _", 0, 2)])


def test_filter_after_many_rules_does_not_grow_plan(spark):
    def edit_and_filter(n_rules):
        script = [Rule("", f"(x){n}$", f"x{n + 1}") for n in range(n_rules)]
        return edited(spark, script, [("a", "x0"), ("b", "y")]).filter("n_edits > 0")

    assert_rows(edit_and_filter(24), [("a", "x24", 0, 24)])
    assert get_physical_plan(edit_and_filter(24)).count("regexp") == get_physical_plan(
        edit_and_filter(2)
    ).count("regexp")


def test_standard_deletions_remove_css_blocks(spark):
    css_cases = {
        "a {\n x\n}\na.el {\n}\n": "a.el {\n}\n",
        "p {\n}\na {\n x\n": "p {\n}\n",
        "a {\n }\n}\nz\na {\n}": "z\n",
        "a {\r\n}\r\n": "a {\r\n}\r\n",
        "a {\nh1.groupheader {\n}\nx\n}\ny": "y",
        "a {\n" + " x\n" * 100_000 + "}\nend": "end",
    }
    files = [(doc_text.STYLESHEET_PATH, css) for css in css_cases]
    assert_rows(
        edited(spark, doc_text.STANDARD_DELETIONS, files),
        zip(css_cases.values()),
        "text",
    )


def test_calls_link_to_longest_matching_symbol_across_trees(spark, make_snapshot):
    page = b'<ul>\nab(\n</ul>\nxab(b() href="/\n<ul>'
    files = tree(
        "a", "tool", {"x.html": page, "x.css": b".menu a {\n}\nb(", "y.css": b"\xff"}
    )
    files += tree(
        "b", "tool", dict.fromkeys(["html/class_b.html", "html/class_ab.html"])
    )
    links = [f'<a href="$BASE/symbols#{name}">{name}</a>(' for name in ("ab", "b")]
    linked_page = f'x{"".join(links)}) href="$BASE/\n'
    result_df = run_edit_script(spark, make_snapshot(repo_files=files).folder)
    expected = [(linked_page, 2, 5), ("b(", 1, 0), *[(None, None, None)] * 3]
    assert_rows(result_df, expected, "text", "n_blocks", "n_edits")


def test_invalid_rule_fails_fast(spark, make_snapshot, workspace):
    with pytest.raises(InvalidSetting):
        Rule(".a", "", "x")
    with pytest.raises(InvalidSetting):
        BlockDeletion(".a", "two\nlines", "}")
    invalid_rules = (Rule(".never", "(", "x"),)
    with pytest.raises(InvalidSetting, match="regular expression"):
        rewrite_text(create_df(spark, [], "doc_files"), invalid_rules)
    with pytest.raises(InvalidSetting, match="regular expression"):
        DocRefresh(
            Run(workspace, "monday"),
            make_snapshot(),
            replace(TRIAL_DOCS, rules=invalid_rules),
        )


def test_refresh_applies_custom_rules_and_overrides(spark, make_snapshot):
    tool_output = {
        "doxygen.conf": b"LANG\nRECURSIVE",
        "html/index.html": b"old",
        "html/a.html": b"old",
    }
    files = tree("a", "tool", tool_output) + tree("a", "checkout", {"b.html": b"old"})
    settings = replace(
        TRIAL_DOCS, rules=(Rule(".html", "old", "$0\\"),), overrides={"LANG": "ru"}
    )
    trees_df = prepare_docs(
        spark, make_snapshot(**build_doc_tables("a", repo_files=files)).folder, settings
    )
    expected = [("doxygen.conf", b"LANG = ru\nRECURSIVE"), ("b.html", b"old")]
    expected += [("html/index.html", b"$0\\"), ("html/a.html", b"$0\\")]
    assert_rows(trees_df.filter("path != 'footer.html'"), expected, "path", "content")


def test_refresh_applies_long_script_and_custom_block_deletions(spark, make_snapshot):
    files = tree("a", "tool", {doc_text.STYLESHEET_PATH: b"a {\n}\nh1 {\n}\n"})
    rename_rules = tuple(Rule(".css", f"^h{n} ", f"h{n + 1} ") for n in range(1, 20))
    deletions = (BlockDeletion(".css", "h20 {", "}"),)
    settings = replace(TRIAL_DOCS, rules=rename_rules, block_deletions=deletions)
    trees_df = prepare_docs(
        spark, make_snapshot(**build_doc_tables("a", repo_files=files)).folder, settings
    )
    assert_rows(trees_df.filter("path != 'footer.html'"), [(b"a {\n}\n",)], "content")
