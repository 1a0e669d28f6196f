"""Small synthetic datasets for tests with hand-computed expected results."""

# Snapshots for the two sync jobs.
GIT = "Repository::Git"
HG = "Repository::Mercurial"

TRACKER_TABLES = {
    "tracker_projects": [
        (project_id, name, f"p{project_id}", 5 if name == "gamma" else 1)
        for project_id, name in enumerate(
            "alpha beta gamma twin twin delta omega legacy".split(), 1
        )
    ],
    "tracker_users": [
        (1, "User", 1, [("a@x", True), ("alt@x", False)]),
        (2, "User", 3, [("b@x", True)]),
        (3, "Group", 1, [("g@x", True)]),
        (4, "User", 1, [("d@x", True)]),
    ],
    "tracker_roles": [(1, "Manager"), (2, "Менеджер"), (3, "Developer")],
    "member_roles": [
        *[(project_id, 1, project_id, 1) for project_id in (1, 4, 5, 7, 8)],
        *[(1, 1, 1, 2), (2, 1, 2, 2), (3, 2, 3, 1), (6, 4, 6, 3), (9, 3, 7, 1)],
    ],
}
HASHED_FORGE_TABLES = TRACKER_TABLES | {
    "hashed_users": [(11, "a@x"), (12, "b@x"), (13, "g@x"), (14, "d@x"), (15, "alt@x")],
    "hashed_repos": [
        (1, "alpha", "h1", 11),
        (2, "beta", "h2", 11),
        (3, "gamma", "h3", 12),
        (4, "twin", "h4", 11),
        (5, "twin", "h5", 11),
        (6, "delta", "h6", 14),
        (7, "omega", "h7", 13),
        (8, "omega", "h8", 15),
        (9, "legacy", "h9", 11),
        (10, "OMEGA", "h10", 11),
    ],
    "repo_links": [
        (101, 1, "/old.git", None, "Git"),
        (102, 6, "/moved.git", "/g/h2.git", GIT),
        (103, 8, "svn://x", "svn://x", "Repository::Subversion"),
        (104, 7, "/g/h3.git", "/g/h3.git", GIT),
    ],
    "storage_dirs": [(f"/g/h{n}.git",) for n in (1, 2, 3, 4, 10)],
}
NAMED_EXPORT_LINES = [
    "team/alpha|hg|a@x",
    "beta/|git|a@x",
    "gamma|hg|b@x",
    "delta|hg|d@x",
]
NAMED_EXPORT_LINES += [
    "legacy|svn|a@x",
    "legacy|svn|a@x",
    "omega|hg",
    "",
    "|hg|a@x",
    "a|b|hg|a@x",
]
NAMED_FORGE_TABLES = TRACKER_TABLES | {
    "named_export": [
        ("/r", "paths"),
        *[(line, "repositories") for line in NAMED_EXPORT_LINES],
    ],
    "repo_links": [
        (201, 1, "/r/gone", "/r/gone", "Mercurial"),
        (202, 4, "/r/gamma", "/r/gamma", HG),
        (203, 2, "/r/delta", "/r/delta", HG),
    ],
    "storage_dirs": [("/r/gone",), ("/r/gamma/.hg",), ("/r/delta/.hg",)],
}

# Snapshot for the documentation refresh job.
PAGE_HTML = b'<div class="contents">\n</div>\n'
UNCHANGED_DOC_FILES = [
    ("due/notes.txt", b"by hand"),
    ("failing/tag", b"1.0.0\n"),
    ("failing/html/index.html", b"old"),
    ("current/tag", b"2.0.0\n"),
    (".hidden/x", None),
]
REPLACED_DOC_FILES = [("due/tag", b"1.0.0\n"), ("due/html/stale.html", b"old")]
DOC_TABLES = {
    "tracker_projects": [
        (project_id, name.title(), name, 1, ["embedded"])
        for project_id, name in enumerate(["due", "failing", "current", "unlinked"])
    ],
    "repo_links": [(n, n, None, f"/r/repo{n}/", "Mercurial") for n in range(3)],
    "storage_dirs": [(f"/r/repo{n}/.hg",) for n in range(3)],
    "repo_tags": [
        (f"/r/repo{n}/", tag) for n in range(3) for tag in ("1.0.0", "2.0.0")
    ],
    "repo_files": [
        ("/r/repo0/", "2.0.0", "checkout", "README", "<Ёж>".encode("windows-1251")),
        ("/r/repo0/", "2.0.0", "checkout", "Makefile", b"\0"),
        ("/r/repo0/", "2.0.0", "tool", "html/index.html", PAGE_HTML),
        ("/r/repo0/", "2.0.0", "tool", "html/repo0-2.0.0.pdf", b"overwritten"),
        ("/r/repo0/", "2.0.0", "tool", "latex/refman.pdf", b"%PDF"),
        ("/r/repo1/", "2.0.0", "tool", "html/index.html", None),
    ],
    "doc_files": [
        *UNCHANGED_DOC_FILES,
        *REPLACED_DOC_FILES,
        ("unlinked/tag", b"1"),
        ("gone/.x", None),
    ],
}

# SQLite setup scripts that simulate the live databases.
LINKS_DB_SQL = """
CREATE TABLE repositories (
    id INTEGER PRIMARY KEY AUTOINCREMENT, project_id, url, root_url, type, path_encoding, is_default
);
INSERT INTO repositories VALUES
    (1, 1, '/old', NULL, 'Git', '', 1), (900000, 2, '', '/kept', NULL, NULL, NULL);
"""
TRACKER_DB_SQL = f"""{LINKS_DB_SQL}
CREATE TABLE projects (id, name, identifier, status, description);
INSERT INTO projects VALUES (1, 'Жук', 'zhuk', 1, ''), (2, 'b', 'b', 5, '');
CREATE TABLE enabled_modules (project_id, name);
INSERT INTO enabled_modules VALUES (1, 'wiki'), (1, 'embedded'), (1, 'wiki');
CREATE TABLE users (id, type, status);
INSERT INTO users VALUES (1, 'User', 1), (2, NULL, 3);
CREATE TABLE email_addresses (user_id, address, is_default);
INSERT INTO email_addresses VALUES (1, 'b@x', 0), (1, 'a@x', 1);
CREATE TABLE roles (id, name);
CREATE TABLE members (id, user_id, project_id);
INSERT INTO members VALUES (7, 1, 1), (8, 2, 1);
CREATE TABLE member_roles (member_id, role_id);
INSERT INTO member_roles VALUES (7, 3), (7, 4);
"""
HASHED_FORGE_DB_SQL = """
CREATE TABLE users (id, email);
CREATE TABLE roles (id);
CREATE TABLE repositories (id, name, hashed_path, user_id);
INSERT INTO repositories VALUES (1, 'a', 'h', NULL);
"""
NAMED_FORGE_DB_SQL = """
CREATE TABLE ui_settings (ui_id, ui_section, ui_value);
INSERT INTO ui_settings VALUES (1, 'web', 'false'), (2, 'paths', '/r');
CREATE TABLE users (user_id, email);
INSERT INTO users VALUES (1, 'a@x'), (2, NULL);
CREATE TABLE repositories (repo_id, repo_name, repo_type, user_id);
INSERT INTO repositories VALUES (1, 't/a b', 'hg', 1), (2, 'c', 'git', 2), (3, 'd', 'hg', 9);
"""
