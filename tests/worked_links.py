"""Test cases for the link queries: input tables and hand-computed expected rows."""

from tests.cases import GIT, HASHED_FORGE_TABLES, HG, NAMED_FORGE_TABLES, TRACKER_TABLES

HASHED_PATHS = {repo_id: f"/g/h{repo_id}.git" for repo_id in range(1, 12)}
ALPHA = "/r/team/alpha"
BETA = "/r/beta/"
LEGACY = "/r/legacy"

BOTH_FORGES_TABLES = {
    **HASHED_FORGE_TABLES,
    **NAMED_FORGE_TABLES,
    "hashed_repos": [*HASHED_FORGE_TABLES["hashed_repos"], (11, "alpha", "h11", 14)],
    "repo_links": [
        *HASHED_FORGE_TABLES["repo_links"],
        *NAMED_FORGE_TABLES["repo_links"],
        (301, 1, HASHED_PATHS[1], HASHED_PATHS[1], GIT),
        (302, 6, HASHED_PATHS[6], None, GIT),
        (303, 3, None, "/r/gamma", HG),
    ],
}
STORED_LINK_TABLES = {
    "repo_links": [
        (-1, 1, "/gone", "/gone//", "Git"),
        (63, 1, "/bare", None, HG),
        (64, 1, "/", "", GIT),
        (2, 1, "/gone", "/a.git/", GIT),
        (3, 1, None, "/b", "Mercurial"),
        (4, 1, "/svn", "/svn", "Subversion"),
    ],
    "storage_dirs": [
        ("/a.git",),
        ("/a.git",),
        ("/b/.hg",),
        ("/bare",),
        ("/gone/x",),
        ("/svn",),
    ],
    "repo_tags": [
        *[("/a.git/", "v1.0.0x")] * 2,
        *[("/b", "1.0"), ("/a.git", "2.0.0"), ("/svn", "1.0.0"), ("/gone//", "1.0.0")],
    ],
}
UNUSED_ROLES = ("Ответственный", "Major", "Responsible")

CASES = {
    "validate_snapshots": (
        {
            "tracker_projects": [(1, "a", "a", 1)],
            "tracker_roles": [(1, "Manager")],
            "tracker_users": [
                (1, "User", 1, [("a@x", True), ("a@x", True), ("", True)]),
                (2, "User", 3, [("b@x", True), ("B@x", True)]),
                (3, "User", 1, [("c@x", None)]),
                (4, "Group", 1, None),
            ],
            "member_roles": [(1, 1, 1, None), (2, 9, 9, 1), (2, 9, 9, 1), (3, 1, 1, 9)],
            "repo_links": [(1, 1), (2, 9)],
            "hashed_users": [(1, None)],
            "hashed_repos": [
                (1, "a", "h1", 1),
                (2, "a", "h2", 9),
                (3, "a", "h3", None),
            ],
        },
        [
            *[
                ("link_project", 2),
                ("member_user", 2),
                ("member_project", 2),
                ("member_role", 3),
            ],
            *[("repo_owner", 2), ("repo_owner", 3)],
            *[("several_default_addresses", 2), ("no_default_address", 3)],
        ],
    ),
    "probe_link_paths": (
        STORED_LINK_TABLES,
        [
            ("/gone", False, 2),
            ("/bare/.hg", False, 1),
            ("/a.git", True, 1),
            ("/b/.hg", True, 1),
        ],
    ),
    "scan_linked_tags": (
        STORED_LINK_TABLES,
        [("/a.git/", "v1.0.0x", True), ("/b", "1.0", False)],
    ),
    "delete_batches": (STORED_LINK_TABLES, [(63, 2, "-1,63"), (0, 1, "64")]),
    "resolve_repo_owners": (
        BOTH_FORGES_TABLES,
        [
            *[
                ("hashed", HASHED_PATHS[repo_id], "a@x", 1)
                for repo_id in (1, 2, 4, 5, 9, 10)
            ],
            *[
                ("hashed", HASHED_PATHS[3], "b@x", 2),
                ("hashed", HASHED_PATHS[6], "d@x", 4),
                ("hashed", HASHED_PATHS[11], "d@x", 4),
            ],
            *[("named", path, "a@x", 1) for path in (ALPHA, BETA, LEGACY)],
            ("named", "/r/delta", "d@x", 4),
        ],
    ),
    "match_projects": (
        TRACKER_TABLES
        | {
            "hashed_repos": [
                (3, "gamma", "h3"),
                (4, "twin", "h4"),
                (10, "OMEGA", "h10"),
            ],
            "named_export": [("/r", "paths"), ("gamma|hg|", "repositories")],
        },
        [
            ("hashed", HASHED_PATHS[3], "gamma", 1, 3),
            ("hashed", HASHED_PATHS[4], "twin", 2, 4),
            ("hashed", HASHED_PATHS[10], "OMEGA", 0, None),
            ("named", "/r/gamma", "gamma", 0, None),
        ],
    ),
    "mislinked_links": (
        TRACKER_TABLES
        | {
            "hashed_repos": [(1, "gamma", "h1"), (2, "alpha", "h1"), (3, "beta", "h1")],
            "repo_links": [
                (1, 1, HASHED_PATHS[1]),
                (2, 2, None, HASHED_PATHS[1]),
                (3, 99, HASHED_PATHS[1]),
            ],
        },
        [
            (1, "hashed", HASHED_PATHS[1], "beta", 1, "alpha"),
            (2, "hashed", HASHED_PATHS[1], "alpha", 2, "beta"),
        ],
    ),
    "unlinked_candidates": (
        BOTH_FORGES_TABLES,
        [("hashed", "twin", 5, 2, HASHED_PATHS[4])],
    ),
    "blocked_candidates": (
        BOTH_FORGES_TABLES,
        [
            ("hashed", 1, HASHED_PATHS[1], "linked", 301),
            ("hashed", 2, HASHED_PATHS[2], "path_taken", 102),
            ("hashed", 3, HASHED_PATHS[3], "path_taken", 104),
            *[
                ("hashed", 4, HASHED_PATHS[repo_id], "project_taken", 202)
                for repo_id in (4, 5)
            ],
            *[("hashed", 5, HASHED_PATHS[repo_id], "free", None) for repo_id in (4, 5)],
            ("hashed", 8, HASHED_PATHS[9], "project_taken", 103),
            ("named", 1, ALPHA, "project_taken", 101),
            ("named", 2, BETA, "project_taken", 203),
            ("named", 8, LEGACY, "project_taken", 103),
        ],
    ),
    "attach_diagnosis": (
        BOTH_FORGES_TABLES,
        [
            *[
                ("hashed", HASHED_PATHS[repo_id], name, "eligible")
                for repo_id, name, *_ in HASHED_FORGE_TABLES["hashed_repos"][:5]
            ],
            ("hashed", HASHED_PATHS[6], "delta", "no_role"),
            *[
                ("hashed", HASHED_PATHS[repo_id], "omega", "no_user")
                for repo_id in (7, 8)
            ],
            ("hashed", HASHED_PATHS[9], "legacy", "eligible"),
            ("hashed", HASHED_PATHS[10], "OMEGA", "no_project"),
            ("hashed", HASHED_PATHS[11], "alpha", "not_member"),
            ("named", ALPHA, "alpha", "eligible"),
            ("named", BETA, "beta", "eligible"),
            ("named", LEGACY, "legacy", "eligible"),
            ("named", "/r/gamma", "gamma", "no_user"),
            ("named", "/r/delta", "delta", "no_role"),
        ],
    ),
    "unentitled_links": (
        BOTH_FORGES_TABLES,
        [
            (302, "hashed", HASHED_PATHS[6], 6, "p6"),
            (303, "named", "/r/gamma", 3, "p3"),
        ],
    ),
    "case_blind_candidates": (
        TRACKER_TABLES
        | {
            "hashed_users": [(11, "a@x")],
            "hashed_repos": [
                (repo_id, name, f"h{repo_id}", 11)
                for repo_id, name in enumerate(["alpha", "OMEGA", "beta "], 1)
            ],
            "named_export": [("/r", "paths"), ("Beta|hg|A@X", "repositories")],
        },
        [
            ("hashed", 1, HASHED_PATHS[1], True),
            ("hashed", 7, HASHED_PATHS[2], False),
            ("named", 2, "/r/Beta", False),
        ],
    ),
    "forge_contention": (
        BOTH_FORGES_TABLES,
        [
            (1, "alpha", 1, 1, HASHED_PATHS[1], ALPHA, "hashed"),
            (2, "beta", 1, 1, HASHED_PATHS[2], BETA, "other"),
            (8, "legacy", 1, 1, HASHED_PATHS[9], LEGACY, "other"),
        ],
    ),
    "forge_contention with other links": (
        BOTH_FORGES_TABLES
        | {"repo_links": [(1, 1, HASHED_PATHS[1], ALPHA), (2, 2, None, BETA)]},
        [
            (1, "alpha", 1, 1, HASHED_PATHS[1], ALPHA, "both"),
            (2, "beta", 1, 1, HASHED_PATHS[2], BETA, "named"),
            (8, "legacy", 1, 1, HASHED_PATHS[9], LEGACY, "none"),
        ],
    ),
    "role_removal_impact": (
        BOTH_FORGES_TABLES,
        [
            *[("hashed", "Manager", 7, 6, 4), ("hashed", "Менеджер", 2, 1, 1)],
            *[("named", "Manager", 2, 1, 1), ("named", "Менеджер", 2, 1, 1)],
            *[
                (forge, role, 0, 0, 0)
                for forge in ("hashed", "named")
                for role in UNUSED_ROLES
            ],
        ],
    ),
    "flapping_links": (
        HASHED_FORGE_TABLES
        | {"repo_links": [(105, 5, HASHED_PATHS[5], HASHED_PATHS[5], GIT), (103, 8)]},
        [("hashed", 5, HASHED_PATHS[5], True)],
    ),
    "flapping_links for the first time": (
        NAMED_FORGE_TABLES,
        [("named", 1, ALPHA, False)],
    ),
    "storage_reconciliation": (
        {
            "hashed_repos": [(1, "a", "h1"), (2, "b", "h2")],
            "named_export": [("/r", "paths"), ("c/|hg|", "repositories")],
            "storage_dirs": [
                (HASHED_PATHS[1],),
                ("/r/c/.hg",),
                ("/left.git",),
                ("/svn",),
                ("/unasked",),
            ],
            "repo_links": [
                (1, 1, HASHED_PATHS[1], f"{HASHED_PATHS[1]}/"),
                (2, 1, HASHED_PATHS[1], "/svn"),
                (3, 9, HASHED_PATHS[1], "/"),
            ],
        },
        [
            *[
                (HASHED_PATHS[1], True, True, 3, 2),
                (HASHED_PATHS[2], True, False, 0, 0),
                ("/r/c", True, True, 0, 0),
            ],
            *[("/left.git", False, True, 0, 0), ("/svn", False, True, 1, 1)],
        ],
    ),
    "link_conflict_groups": (
        {
            "repo_links": [
                (5, 1, "/a"),
                (4, 1, "", "/b"),
                (6, 2, "/b", "/c"),
                (7, 3, "", "/d"),
            ]
        },
        [(link_id, 4, 3, 2, 3) for link_id in (4, 5, 6)],
    ),
    "identity_groups": (
        {
            "tracker_users": [
                (1, "User", 1, [("a@x", True), (" ", True)]),
                (2, "Group", 3, [(" A@X", False), ("b@x", None)]),
                (3, "User", 1, [("b@x", True)]),
                (4, "User", 1, [("", True)]),
            ],
            "hashed_users": [(1, "B@x "), (2, "")],
            "hashed_repos": [(1, "a", "h1", 1), (2, "a", "h2", 1), (3, "a", "h3", 2)],
        },
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)],
    ),
}
