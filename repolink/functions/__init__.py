"""Column expressions for paths, repository types, versions, charsets and text edits."""
