"""Test cases for the documentation queries: input tables and hand-computed expected rows."""

from datetime import UTC, date, datetime, timedelta

from tests.cases import DOC_TABLES, HASHED_FORGE_TABLES, PAGE_HTML, TRACKER_TABLES

MICROS_PER_DAY = 86_400_000_000


def day(days_since_epoch: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=days_since_epoch)


def build_doc_tables(*identifiers: str, **overrides: list[tuple]) -> dict:
    """Build tables for projects with a Git repository at /<identifier>, tagged 1.0.0 and 2.0.0."""
    projects = list(enumerate(identifiers))
    return {
        "tracker_projects": [
            (n, name.upper(), name, 1, ["embedded"]) for n, name in projects
        ],
        "repo_links": [(n, n, None, f"/{name}", "Git") for n, name in projects],
        "storage_dirs": [(f"/{name}",) for name in identifiers],
        "repo_tags": [
            (f"/{name}", tag) for name in identifiers for tag in ("1.0.0", "2.0.0")
        ],
        **overrides,
    }


def tree(identifier: str, origin: str, files: dict, tag: str = "2.0.0") -> list[tuple]:
    return [
        (f"/{identifier}", tag, origin, path, content)
        for path, content in files.items()
    ]


MANIFEST = (
    b"BASEDIR=src\nBASEDIR=..\nPKGS=gee  io gee\n PKGS=x\nPKGS=\nPKGS=y\r\nPKGS=$(id)\n"
)
SOURCE_FILES = {
    "src/b.vala": b"bb",
    "src/.x/a.vapi": None,
    "src2/c.vala": b"",
    "src/d.c": b"\xe6",
}
TOOL_OUTPUT_FILES = {
    "doxygen.conf": b"RECURSIVE = NO",
    "html/doxygen.css": b"body, table, div, p, dl {\na {\n}",
    "html/index.html": PAGE_HTML,
    "latex/Makefile": b"pdflatex",
}
CHECKOUT_FILES = {"valadoc_env": MANIFEST, "README": b"hello", **SOURCE_FILES}
TRANSCODED_FILES = CHECKOUT_FILES | {"src/d.c": "ж".encode()}
MAKE_RULE_TEMPLATE = "pdflatex{0};xpdflatex pdflatex_ épdflatex{0}"
VALA_TABLES = build_doc_tables(
    "v",
    repo_files=tree("v", "checkout", CHECKOUT_FILES)
    + tree("v", "tool", TOOL_OUTPUT_FILES),
)

CASES = {
    "doc_enabled_links": (
        DOC_TABLES
        | {"repo_links": [(7, 0, None, "/a", "Git", "", True), (3, 0), (4, 99)]},
        [(7, "due", "Git", "/a", True, False), (3, "due", None, None, None, True)],
    ),
    "select_source_files": (
        VALA_TABLES,
        [("/v", "2.0.0", "src/b.vala", 2), ("/v", "2.0.0", "src/.x/a.vapi", None)],
    ),
    "select_source_files of a whole tree": (
        {
            "repo_files": tree(
                "v", "checkout", {"valadoc_env": b"BASEDIR=.", "a.vala": b""}
            )
            + tree("v", "tool", {"b.vala": b""})
            + tree("w", "checkout", {"a.vala": b""})
        },
        [("/v", "2.0.0", "a.vala", 0)],
    ),
    "ignored_manifest_lines": (
        VALA_TABLES,
        [
            ("/v", "2.0.0", 2, "BASEDIR=..", "leaves_the_tree"),
            ("/v", "2.0.0", 4, " PKGS=x", "misspelled_key"),
            ("/v", "2.0.0", 5, "PKGS=", "no_value"),
            ("/v", "2.0.0", 6, "PKGS=y\r", "carriage_return"),
            ("/v", "2.0.0", 7, "PKGS=$(id)", "unsafe_character"),
        ],
    ),
    "build_orders": (
        VALA_TABLES,
        [
            ("v", "/v", "2.0.0", "valadoc", "v", "V-2.0.0", "v-2.0.0.pdf")
            + ('<hr /><a href="v-2.0.0.pdf">v-2.0.0.pdf</a>',)
        ],
    ),
    "manifest_build_orders": (
        VALA_TABLES,
        [
            ("v", "/v", "2.0.0", kind, position, value)
            for kind, values in {
                "output": ["v-2.0.0"],
                "option": ["--no-protected"],
                "basedir": ["src"],
                "package": ["--pkg=gee", "--pkg=io", "--pkg=gee"],
                "source": ["src/.x/a.vapi", "src/b.vala"],
            }.items()
            for position, value in enumerate(values, 1)
        ],
    ),
    "prepare_docs": (
        VALA_TABLES,
        [("v", "2.0.0", "checkout", *file) for file in TRANSCODED_FILES.items()]
        + [("v", "2.0.0", "tool", *file) for file in TOOL_OUTPUT_FILES.items()],
    ),
    "patch_stylesheets": (VALA_TABLES, [("/v", "2.0.0", "table, p, dl {\n")]),
    "patch_latex_files": (
        {
            "repo_files": tree("a", "checkout", {"Makefile": None})
            + tree(
                "a", "tool", {"latex/Makefile": MAKE_RULE_TEMPLATE.format("").encode()}
            )
            + tree(
                "a",
                "tool",
                {"latex/refman.tex": b"\\usepackage{babel}\r\\usepackage{babel}\n"},
            )
            + tree("b", "tool", {"Makefile": b"", "latex/Makefile": b"pdflatex"})
        },
        [
            (
                "/a",
                "2.0.0",
                "latex/Makefile",
                MAKE_RULE_TEMPLATE.format(" -interaction batchmode"),
            ),
            ("/a", "2.0.0", "latex/refman.tex")
            + ("\\usepackage[russian]{babel}\r\\usepackage{babel}\n",),
        ],
    ),
    "rewrite_text": (
        {
            "repo_files": tree("a", "checkout", {"a.css": b"font-size: 9px"})
            + tree(
                "a",
                "tool",
                {"index.html": b'href="/login href="/login\n', "a.txt": b""},
            )
            + tree("a", "tool", {"a.conf": b"OUTPUT_LANGUAGE = x\r\n"})
            + tree("a", "tool", {"a.css": b"", "a.tex": b"\xff"})
        },
        [
            ("/a", "2.0.0", "index.html", 'href="$BASE/account href="$BASE/login\n', 3),
            ("/a", "2.0.0", "a.conf", "OUTPUT_LANGUAGE = Russian\n", 1),
            ("/a", "2.0.0", "a.css", "", 0),
            ("/a", "2.0.0", "a.tex", None, None),
        ],
    ),
    "backfill_release_history": (
        {
            "repo_tags": [
                ("r", tag, None, day(seen_day))
                for tag, seen_day in [
                    ("1.0.0", 0),
                    ("1.1.0", 0.99),
                    ("tip", 1),
                    ("1.0.1", 1),
                ]
                + [("2.0.0", 3), ("1.1.1", 3), ("1.1.0", 4), ("1.2.0", 5), ("1.3.0", 5)]
            ]
        },
        [
            ("r", "1.1.0", date(1970, 1, 1), date(1970, 1, 4), 2),
            ("r", "2.0.0", date(1970, 1, 4), None, 3),
        ],
    ),
    "release_lag": (
        build_doc_tables(
            *"abcd",
            doc_files=[("a/tag", b"2.0.0\n"), ("b/tag", b"1.0.0"), ("c/tag", b"")],
        ),
        [
            ("a", "2.0.0", "2.0.0", "current", 0),
            ("b", "1.0.0", "2.0.0", "behind", 1),
            ("c", "", "2.0.0", "unknown", None),
            ("d", None, "2.0.0", "unpublished", None),
        ],
    ),
    "retagged_releases": (
        build_doc_tables(
            *"ab",
            doc_files=[("a/tag", b"1.0.0"), ("b/tag", b"1.0.0")],
            repo_tags=[
                ("/a", tag, day(created_day))
                for tag in ("1.0.0", "2.0.0")
                for created_day in (1, 2)
            ]
            + [("/b", "1.0.0", created_at) for created_at in (day(1), day(1), None)],
        ),
        [("a", "/a", "1.0.0", MICROS_PER_DAY, 2 * MICROS_PER_DAY)],
    ),
    "version_order_conflicts": (
        {
            "repo_tags": [
                ("a", "9.0.0"),
                ("a", "v1.0.0"),
                ("b", "2.0.0"),
                ("b", "2.0.0-rc1"),
            ]
            + [("c", "1.0.0"), ("c", "2.0.0-rc1"), ("d", "1.0.0-rc1")]
        },
        [("a", "v1.0.0", "9.0.0", "prefix"), ("b", "2.0.0-rc1", "2.0.0", "suffix")],
    ),
    "coverage_report": (
        DOC_TABLES
        | {"repo_links": [*DOC_TABLES["repo_links"], (9, 0, "/gone", None, "Git")]},
        [
            row
            for status in ("1", "all")
            for row in [
                (status, "Mercurial", 3, 1, 3, 1, 2, 1 / 3),
                (status, "none", 1, 0, 0, 0, 0, None),
                (status, "all", 4, 1, 3, 1, 2, 1 / 3),
            ]
        ],
    ),
    "failed_builds": (
        build_doc_tables(
            *"abcde",
            doc_files=[("a/tag", b"1.0.0")],
            repo_files=tree("b", "checkout", {"html/index.html": b""})
            + tree("c", "tool", {"html/a.html": b""})
            + tree("d", "tool", {"html/index.html": None})
            + tree("e", "tool", {"html/index.html": b""}),
        ),
        [
            ("a", "/a", "2.0.0", "1.0.0", "no_tree"),
            ("b", "/b", "2.0.0", None, "no_tool_output"),
            ("c", "/c", "2.0.0", None, "no_front_page"),
            ("d", "/d", "2.0.0", None, "unreadable_front_page"),
        ],
    ),
    "dead_doc_links": (
        {
            "doc_files": [
                ("a/i.html", b'href="x#1" href="./b/../x?2" href="y" href="Y"'),
                ("a/j.html", b'href="/z" href="m:z" href="#z" HREF="z"'),
                ("a/y", None),
                ("a/notes", b'href="z"'),
            ]
        },
        [("a/i.html", "a/x", 2), ("a/i.html", "a/Y", 1)],
    ),
    "release_tree_changes": (
        build_doc_tables(
            *"ab",
            doc_files=[("a/tag", b"1.0.0"), ("b/tag", b"1.0.0")],
            repo_files=tree("a", "checkout", {"old": b"1", ".x": b"ab"}, "1.0.0")
            + tree("a", "checkout", {"y": None, "z": None}, "1.0.0")
            + tree("a", "checkout", {"new": b"1", ".x": b"ba", "y": None, "z": b""})
            + tree("b", "checkout", {"new": b"1"}),
        ),
        [
            *[("a", "old", "removed", 1, None), ("a", "new", "added", None, 1)],
            *[("a", ".x", "modified", 2, 2), ("a", "z", "modified", None, 0)],
        ],
    ),
    "package_closure": (
        build_doc_tables(
            *"ab",
            repo_files=tree(
                "a", "checkout", {"valadoc_env": b"PKGS=b", "x/a.vapi": b""}
            )
            + tree("b", "checkout", {"valadoc_env": b"PKGS=a c", "b.vapi": b""})
            + tree("b", "checkout", {"c.vapi": b""}, "1.0.0"),
        ),
        [
            *[("/a", "b", 1, True), ("/a", "a", 2, True), ("/a", "c", 2, False)],
            *[("/b", "a", 1, True), ("/b", "c", 1, False), ("/b", "b", 2, True)],
        ],
    ),
    "requeue_unfinished_sites": (
        build_doc_tables(
            *"abcdef",
            doc_files=[(f"{name}/tag", b"2.0.0") for name in "abcde"]
            + [(f"{name}/html/index.html", b"") for name in "cde"]
            + [("b/html/index.html", None), ("f/tag", b"1.0.0")],
            doc_file_times=[(f"{name}/tag", day(2)) for name in "acd"]
            + [(f"{name}/html/index.html", day(1 + (name == "d"))) for name in "acde"],
        ),
        [
            ("a", "2.0.0", "no_front_page", 2 * MICROS_PER_DAY, None),
            ("b", "2.0.0", "no_front_page", None, None),
            ("c", "2.0.0", "old_site", 2 * MICROS_PER_DAY, MICROS_PER_DAY),
        ],
    ),
    "doc_refresh with nested identifiers": (
        build_doc_tables(
            *["a", "a/b", "a/html"],
            doc_files=[
                ("a/b/tag", b"1"),
                ("a/b/html/old", b""),
                ("a/b/notes", b"by hand"),
            ],
            repo_files=tree(
                "a", "tool", {"html/index.html": b"1", "html/tag": b"shadowed"}
            )
            + tree("a/b", "tool", {"html/index.html": b"2"})
            + tree("a/html", "tool", {"html/index.html": b"3"}),
        ),
        [
            *[(f"{name}/tag", b"2.0.0\n") for name in ("a", "a/b", "a/html")],
            *[("a/html/index.html", b"1"), ("a/b/html/index.html", b"2")],
            *[("a/html/html/index.html", b"3"), ("a/b/notes", b"by hand")],
        ],
    ),
    "nightly_reconcile": (
        HASHED_FORGE_TABLES
        | {
            "tracker_projects": [
                (*row, ["embedded"]) for row in TRACKER_TABLES["tracker_projects"][:3]
            ],
            "hashed_repos": HASHED_FORGE_TABLES["hashed_repos"][:1],
            "named_export": [("/r", "paths")]
            + [(f"{name}|hg|a@x", "repositories") for name in ("alpha", "beta")],
            "repo_links": [
                (1, 1, "/old", "/old", "Git"),
                (2, 3, "/svn", "/svn", "Subversion"),
            ],
            "storage_dirs": [("/g/h1.git",), ("/r/beta/.hg",)],
            "repo_tags": [("/g/h1.git", "2.0.0"), ("/r/beta", "1.0.0")],
            "repo_files": tree("g/h1.git", "tool", {"html/index.html": b""}),
            "doc_files": [("p9/tag", b"1.0.0")],
        },
        [
            ("p1", "build", "2.0.0", "/g/h1.git", "hashed", True),
            ("p2", "build", "1.0.0", "/r/beta", "named", False),
            ("p3", "no_tags", None, "/svn", "existing", False),
            ("p9", "purge", None, None, None, False),
        ],
    ),
}
