"""Schemas of the snapshot tables. All readers use an explicit schema instead of inference.

Unique keys are each ``id``, project identifiers, a tree's paths per origin, and the paths in the
documentation root. Other columns may have duplicates, and referential integrity isn't guaranteed.
"""

SCHEMAS = {
    # Status 1 is active. The identifier names the project's folder in the documentation root.
    "tracker_projects": (
        "id bigint, name string, identifier string, status int, modules array<string>"
    ),
    # Type "User" is a human user, and status 1 is active.
    "tracker_users": (
        "id bigint, type string, status int, "
        "emails array<struct<address: string, is_default: boolean>>"
    ),
    "tracker_roles": "id bigint, name string",
    # One row per role of a membership; a membership without a role has a null role_id.
    "member_roles": "member_id bigint, user_id bigint, project_id bigint, role_id bigint",
    # The tracker's links, which the syncs modify. Both url and root_url are storage paths.
    "repo_links": (
        "id bigint, project_id bigint, url string, root_url string, type string, "
        "path_encoding string, is_default boolean"
    ),
    # Malformed dump lines, if the links were imported from a dump.
    "link_dump_rejects": "line string, reason string, id bigint",
    "hashed_users": "id bigint, email string",
    # Ids increase in creation order, and user_id references the owner in hashed_users.
    "hashed_repos": "id bigint, name string, hashed_path string, user_id bigint",
    # Optional. If present but empty, the hashed sync attaches nothing.
    "hashed_roles": "id bigint",
    # Raw lines: the storage root in listing "paths", and records in listing "repositories".
    "named_export": "line string, listing string",
    # The directories that exist on repository storage, without trailing slashes.
    "storage_dirs": "path string",
    # Tags observed by polling. The root_url matches the one in the repository's link exactly.
    "repo_tags": "root_url string, tag string, tagged_at timestamp, seen_at timestamp",
    # Optional. A feed of timestamped events, each marking a tag as observed or withdrawn.
    "tag_events": "root_url string, tag string, withdrawn boolean, at timestamp",
    # Release tree files, with origin "checkout" or "tool". Unreadable content is null.
    # The charset_label is manually verified and used only for training.
    "repo_files": (
        "root_url string, tag string, origin string, path string, content binary, "
        "charset_label string"
    ),
    # Optional alternative to repo_files: the folders or archives on storage that hold each tree.
    "tree_locations": "root_url string, tag string, origin string, location string",
    # The documentation root. <identifier>/tag is the marker, and <identifier>/html/ is the site.
    "doc_files": "path string, content binary",
    # Last modification times of doc_files, where known.
    "doc_file_times": "path string, modified_at timestamp",
    # Optional. Per-entry change log for each version of the stored documentation root.
    "doc_history": "version int, identifier string, change string, previous_tag string, tag string",
}
