"""Generate a small synthetic snapshot in which nearly every row is an edge case.

Values are drawn from small pools, so names, email addresses and paths collide frequently. The
corrupt and incorrectly encoded file contents are also synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from random import Random

Tables = dict[str, list[tuple]]

PROJECT_AND_REPO_NAMES = [
    "alpha",
    "Alpha",
    "twin",
    "twin",
    "Жук",
    "жук",
    "h1.git",
    "",
    "a $1\\ 'b'",
    "x\nRECURSIVE",
]
EMAILS = [
    "a@x",
    "a@x",
    "A@x",
    " a@x",
    "b@x",
    "c@x",
    "d@x",
    "e@x",
    "Я@x",
    "я@x",
    "",
    " ",
    None,
]
ROLES = ["Manager", "Manager", "Менеджер", "Major", "manager", "Manager ", "Developer"]
REPO_TYPES = ["Git", "Repository::Git", "Mercurial", "Repository::Mercurial"]
UNSUPPORTED_REPO_TYPES = ["git", "Repository::Subversion", "", None]
TAGS = [
    "1.0.0",
    "1.2.0",
    "1.10.0",
    "1.010.0",
    "v0.1.0",
    "1.10.0-rc1",
    "1.10.0~a",
    "1.2",
    "tip",
]
EDGE_CASE_TAGS = [
    f"1.{'9' * 25}.0",
    "v0.1.0.tar.gz",
    "v0.1.0-бета$1",
    "V9.0.0",
    "",
    "1.2.0\n",
    "1.2.３",
]

LINES_BY_PATH = {
    "valadoc_env": [
        *(
            "BASEDIR=src",
            "BASEDIR=.",
            "BASEDIR=..",
            "BASEDIR=src/lib",
            " BASEDIR=x",
            "BASEDIR=",
        ),
        *(
            "PKGS=gee  gtk+-3.0",
            "PKGS=io gee",
            "PKGS= ",
            "PKGS=a_b",
            "PKGS=net",
            "PKGS=a..b",
        ),
    ],
    "doxygen.conf": [
        *(
            "PROJECT_NAME = x",
            "PROJECT_NAMES",
            " RECURSIVE = NO",
            "RECURSIVE=NO \\",
            "# HAVE_DOT",
        ),
        *(
            "CALLER_GRAPH",
            "EXTRACT_ALL_X = 1",
            "recursive = NO",
            "EXCLUDE_PATTERNS =",
            "",
        ),
    ],
    "html/doxygen.css": [
        *("body, table, div, p, dl {", "h1.groupheader {", "a {", "a { ", "a.el {"),
        *("}", "}", " }", "\tcolor: red;", ""),
    ],
    "html/index.html": [
        *('<div class="contents">', 'x<div class="contents"><div class="contents">y'),
        *('<DIV class="contents">', "</div>", ""),
    ],
    "latex/Makefile": [
        "pdflatex a; pdflatex",
        "xpdflatex pdflatex_ pdflatex2",
        "яpdflatexя",
        "",
    ],
    "latex/refman.tex": [
        r"\usepackage{babel}\usepackage{babel}",
        r"% \usepackage{babel} $1",
        "",
    ],
}
PROSE_LINES = [
    "see http://a.b/c, https://",
    "HTTP://no\thttp://x<y>&z",
    '$1 \\ "q"',
    "Привет ",
    "",
]
HREFS = "a.html a.html#x ?q ./b/../a.html ../../../z b// /abs m:x .. #:".split()
CHECKOUT_PATHS = [
    *(
        "README",
        "ReadMe.md",
        "readme/x",
        "valadoc_env",
        "Makefile",
        "doxygen.conf",
        ".hg/x",
    ),
    *(
        "src/a.vala",
        "src2/a.vala",
        "src/.b/gee.vapi",
        "io.vapi",
        "v/net.vapi",
        "B.Ж.TXT",
        "a.b/c",
    ),
]
TOOL_PATHS = [
    *LINES_BY_PATH,
    "README",
    "footer.html",
    "latex/refman.pdf",
    "html/.x",
    "html/sub/a.html",
]


def generate_edge_case_tables(seed: int, root: str = "/g") -> Tables:
    """Generate rows for every table. With the default root, some paths exist in both forges."""
    rng = Random(seed)
    project_ids = [-64, 0, *range(1, 68), 2**62]
    identifiers = [".hidden", "P2", *[f"p{n}" for n in range(2, len(project_ids))]]
    hashes = [f"h{n}" for n in range(70)]
    repo_dirs = [
        rng.choice(["", "t/", "u/", "u/v/"]) + name + rng.choice(["", "", "/"])
        for name in PROJECT_AND_REPO_NAMES * 4
    ]
    paths = [f"/g/{name}.git" for name in hashes[::2]] + [
        f"{root}/{name}" for name in repo_dirs[::2]
    ]

    tables = _generate_tracker_tables(
        rng, project_ids, identifiers
    ) | _generate_forge_tables(rng, hashes, repo_dirs, root)
    tables["repo_links"] = _generate_links(rng, project_ids, paths)
    tables["storage_dirs"] = [
        (path.rstrip("/") + suffix,)
        for path in [*paths, *paths[:9], "", "/left.git"]
        for suffix in ("", "/.hg")
        if rng.random() < 0.85
    ]
    root_urls = sorted({link[3] for link in tables["repo_links"]} - {None})
    tables["repo_tags"] = [
        tag
        for root_url in root_urls
        for tag in _generate_tag_observations(rng, root_url)
    ]
    tree_keys = sorted(
        {tag[:2] for tag in tables["repo_tags"]} | {(url, TAGS[0]) for url in root_urls}
    )
    tables["repo_files"] = [
        file
        for tree_key in tree_keys
        if rng.random() < 0.9
        for file in _generate_tree_files(rng, tree_key)
    ]
    tables["doc_files"] = _generate_doc_files(rng, [*identifiers, "gone", "P9", ""])
    return tables


def _generate_tracker_tables(
    rng: Random, project_ids: list[int], identifiers: list[str]
) -> Tables:
    modules = [["embedded"]] * 8 + [
        [None, "embedded", "embedded"],
        ["Embedded", None],
        [],
        None,
    ]
    is_default_values = [True, True, True, False, None]

    def generate_emails() -> list[tuple] | None:
        emails = [
            (rng.choice(EMAILS), rng.choice(is_default_values))
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        return emails or rng.choice([[], None])

    return {
        "tracker_projects": [
            (
                project_id,
                rng.choice(PROJECT_AND_REPO_NAMES),
                identifier,
                rng.choice([1, 1, 1, 5]),
                rng.choice(modules),
            )
            for project_id, identifier in zip(project_ids, identifiers)
        ],
        "tracker_users": [
            (
                user_id,
                rng.choice(["User"] * 6 + ["Group", None]),
                rng.choice([1, 1, 1, 3]),
                generate_emails(),
            )
            for user_id in range(-2, 28)
        ],
        "tracker_roles": list(enumerate(ROLES)),
        "member_roles": [
            (n // 2, rng.randrange(-2, 30), rng.choice([*project_ids, 999]), role_id)
            for n, role_id in enumerate(rng.choices([*range(8), None], k=600))
            for _ in range(rng.choice([1, 1, 2]))
        ],
    }


def _generate_forge_tables(
    rng: Random, hashes: list[str], repo_dirs: list[str], root: str
) -> Tables:
    type_codes = ["hg", "hg", "git", "svn", "", "Mercurial"]
    records = [
        f"{name}|{rng.choice(type_codes)}|{rng.choice(EMAILS) or ''}"
        for name in repo_dirs * 2
    ]
    malformed = ["", "cut|hg", "a|b|hg|a@x", "|hg|a@x", "||"]
    return {
        "hashed_users": list(enumerate(EMAILS)),
        "hashed_repos": [
            (
                repo_id,
                rng.choice(PROJECT_AND_REPO_NAMES),
                hashed_path,
                rng.choice([*range(len(EMAILS) + 1), None]),
            )
            for repo_id, hashed_path in enumerate(hashes, -3)
        ],
        "named_export": [
            (line, "repositories") for line in records + records[:9] + malformed * 2
        ]
        + [(root, "paths"), (root, "paths"), ("x|hg|a@x", "other")],
    }


def _generate_links(
    rng: Random, project_ids: list[int], paths: list[str]
) -> list[tuple]:
    def perturb_path(path: str) -> str | None:
        return rng.choice(
            [path] * 14 + [f"{path}//", f"{path} ", rng.choice(paths), "/", "", None]
        )

    return [
        (
            link_id,
            rng.choice([*project_ids, 999]),
            perturb_path(path),
            perturb_path(path),
            rng.choice(REPO_TYPES * 5 + UNSUPPORTED_REPO_TYPES),
            rng.choice(["", None, "a\tb\\n\r\n\0", "\\N", "NULL", ' "q" ']),
            rng.choice([True, False, None]),
        )
        for link_id, path in zip(range(-130, 900, 10), rng.choices(paths, k=75))
    ]


def _generate_tag_observations(rng: Random, root_url: str) -> list[tuple]:
    base_times = [
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        datetime(2023, 12, 31, 23, tzinfo=UTC),
    ]
    day = timedelta(days=1)
    delays = [None, timedelta(0), day, day + timedelta(microseconds=1), -2 * day]
    rows = []
    for tag in rng.choices(TAGS * 4 + EDGE_CASE_TAGS, k=rng.randrange(7)):
        for delay in rng.choices(delays, k=rng.choice([1, 1, 3])):
            seen_at = rng.choice(base_times) + timedelta(hours=rng.randrange(3))
            rows.append(
                (root_url, tag, None if delay is None else seen_at - delay, seen_at)
            )
    return rows


def _generate_file_content(rng: Random, lines: list[str]) -> bytes | None:
    line_endings = ["\n"] * 7 + ["\r\n"]
    text = "".join(
        line + rng.choice(line_endings)
        for line in rng.choices(lines, k=rng.randrange(9))
    )
    text = text.removesuffix("\n") if rng.random() < 0.4 else text
    corrupt = [
        None,
        b"\x98\xff",
        b"\xed\xa0\x80",
        text.encode("utf-16"),
        text.encode() + b"\0",
    ]
    legacy_encoded = [
        f"{text}\n№ Ёж".encode("windows-1251", "ignore"),
        text.encode("utf-8-sig"),
    ]
    return rng.choice([text.encode()] * 24 + corrupt + legacy_encoded * 2)


def _generate_tree_files(rng: Random, tree_key: tuple[str, str]) -> list[tuple]:
    pdf_path = f"html/{tree_key[0].removesuffix('/').rsplit('/')[-1]}-{tree_key[1]}.pdf"
    files = [("checkout", path) for path in CHECKOUT_PATHS if rng.random() < 0.4]
    files += [("tool", path) for path in [*TOOL_PATHS, pdf_path] if rng.random() < 0.8]
    return [
        (
            *tree_key,
            origin,
            path,
            _generate_file_content(rng, LINES_BY_PATH.get(path, PROSE_LINES)),
        )
        for origin, path in files
    ]


def _generate_doc_files(rng: Random, dir_names: list[str]) -> list[tuple]:
    anchors = [f'<a href="{href}">' for href in HREFS] + ['HREF="z"', 'href="open']
    tag_markers = [f"{tag}\n".encode() for tag in TAGS[:6] + TAGS[:1] * 4]
    tag_markers += [b"1.2.0", b"1.2.0\n\n", b"1.2.0\r\n", b"", b"\xff", None]
    rows = [
        ("loose.html", _generate_file_content(rng, anchors)),
        ("p3", b"a file"),
        (".keep", None),
    ]
    for dir_name in rng.sample(dir_names, k=len(dir_names) * 4 // 5):
        relative_paths = [
            "html/index.html",
            "html/a.html",
            "html",
            "notes/tag",
            ".x",
            "tag/x",
        ]
        rows += [
            (f"{dir_name}/{path}", _generate_file_content(rng, anchors))
            for path in rng.sample(relative_paths, 3)
        ]
        rows += [(f"{dir_name}/tag", rng.choice(tag_markers))] * (rng.random() < 0.9)
    return rows
