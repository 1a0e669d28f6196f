"""Parse the named forge's export, which is the raw output of its database client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, size, split, when

from repolink.errors import InvalidInput
from repolink.functions.paths import named_repo_path, non_empty, repo_basename
from repolink.functions.scm import scm_type

ROOT_LISTING = "paths"
REPO_LISTING = "repositories"
RECORD_COLUMNS = ("name", "path", "type", "email")


def get_storage_root(export: DataFrame) -> str:
    """Return the forge's storage root. Exactly one is required to resolve repository paths."""
    lines = export.filter(col("listing") == ROOT_LISTING)
    min_root, max_root = lines.agg(F.min("line"), F.max("line")).first()
    if min_root is None:
        raise InvalidInput("the export names no storage root")
    if min_root != max_root:
        raise InvalidInput(
            f"the export names several storage roots: {min_root!r}, {max_root!r}"
        )
    return min_root


def parse_export(export: DataFrame) -> DataFrame:
    """Parse each ``name|type|owner email`` line, without trimming or unquoting.

    Returns line, reason, name, path, type and email. Rejected lines have a ``reason`` and null
    record columns; valid lines have a null ``reason``. Duplicate lines are preserved.
    """
    fields = col("fields")
    reason = (
        when(col("line") == "", "blank")
        .when(size(fields) < 3, "too_few_fields")
        .when(size(fields) > 3, "too_many_fields")
        .when(get(fields, 0) == "", "no_name")
    )
    full_name, scm_code, email = (
        when(isnull("reason"), get(fields, i)) for i in range(3)
    )
    path = named_repo_path(get_storage_root(export), full_name)
    return (
        export.filter(col("listing") == REPO_LISTING)
        .withColumn("fields", split("line", r"\|"))
        .withColumn("reason", reason)
        .select(
            "line",
            "reason",
            repo_basename(path).alias("name"),
            path.alias("path"),
            scm_type(scm_code).alias("type"),
            non_empty(email).alias("email"),
        )
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the name, path, type and email of each valid record in a parsed export."""
    return parsed.filter(isnull("reason")).select(*RECORD_COLUMNS)


def count_line_occurrences(parsed: DataFrame) -> DataFrame:
    """Return one row per distinct line of a parsed export, with its count in ``copies``."""
    return parsed.groupBy(*parsed.columns).agg(count("*").alias("copies"))
