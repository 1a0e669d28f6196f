"""A Merkle manifest of a dataset: a single root digest, and a short inclusion proof per row.

The rows of a group, such as a language, are the leaves of one tree, ordered by ``doc_id``. The
roots of these trees (*subroots*), ordered by group, are the leaves of a top-level tree whose root
identifies the dataset. Given a trusted root, any row can be verified without the others.

Only digests are shuffled. Trees and proofs are built in blocks, so groups can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    greatest,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from repolink.errors import InvalidSetting
from repolink.llm.postorder_log import PostorderLog, compute_root_from_proof, to_hex
from repolink.scaling import materialize, side_by_side, skew_join, with_position
from repolink.sources.snapshot import read_validated_parquet

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_SCHEMA = "root string, fields array<string>, group string, block_levels int"
_TABLE_SCHEMAS = {
    "rows": "tree string, index bigint, digest binary, doc_id bigint",
    "groups": "tree string, index bigint, digest binary, group string",
}


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<n_bytes>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return unhex(
        sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)
    )


def verify_proofs(
    rows: DataFrame, root: str, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Add ``verified``: whether each row's fields and ``proof`` hash to the trusted root.

    This needs no manifest or shuffle, and duplicate rows are checked individually. Proofs are
    untrusted input, so a null proof fails, as does any step that is neither empty nor one digest.
    Otherwise, a recorded text containing a forged row's digest could pose as that row's parent node.
    """

    def is_well_formed(step: Column) -> Column:
        sibling = coalesce(step["left"], step["right"], lit(""))
        is_one_sided = step["left"].isNull() | step["right"].isNull()
        return is_one_sided & sibling.rlike(r"\A([0-9a-f]{64})?\z")

    proof = col("proof")
    is_valid = forall(proof, is_well_formed) & (
        compute_root_from_proof(to_hex(leaf_digest(fields)), proof) == root
    )
    return rows.withColumn("verified", coalesce(is_valid, lit(False)))


class Manifest:
    """A stored Merkle manifest.

    Attributes:
        root: The dataset's hex digest, or None if it has no rows.
        fields: The columns hashed into each leaf.
        group: The grouping column. Each distinct value has its own tree.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        summary = read_validated_parquet(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA
        ).first()
        self.root, self.fields, self.group, self._block_levels = summary
        self.row_log = PostorderLog(spark, f"{folder}/rows", self._block_levels)
        self.group_log = PostorderLog(spark, f"{folder}/groups", self._block_levels)

    def proofs(self) -> DataFrame:
        """Return each recorded row's ``doc_id``, ``leaf``, ``subroot`` and ``proof`` to the root.

        A proof has one step per level, holding the ``left`` sibling, the ``right`` one, or neither.
        """
        return self._prove(self._leaves("rows")).select(
            "doc_id", "leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the dataset against the root.

        Each row is matched to a leaf by digest, falling back to the first leaf with its id. An
        unmatched row has no proof and fails verification. Duplicate rows are reported once.

        Returns:
            The columns of ``proofs``; ``folded_root``, recomputed from the row's current contents
            and its proof; ``verified``, whether that equals the root; and the count of ``copies``.
        """
        leaves = self._leaves("rows")
        first_position = F.min(struct("tree", "index"))
        candidates = (
            _compute_leaf_digests(docs, self.fields).groupBy("doc_id", "digest").count()
        )
        for join_key in ("digest", "doc_id"):
            first_leaves = leaves.groupBy(join_key).agg(
                first_position.alias(f"by_{join_key}")
            )
            candidates = skew_join(candidates, first_leaves, join_key, "left")
        with_positions = candidates.withColumn(
            "place", coalesce("by_digest", "by_doc_id")
        )
        proofs = self._prove(
            with_positions.select("doc_id", "digest", "count", "place.*")
        )
        with_roots = proofs.withColumn(
            "folded_root", compute_root_from_proof(to_hex(col("digest")), col("proof"))
        )
        is_verified = coalesce(col("folded_root") == lit(self.root), lit(False))
        return with_roots.withColumns(
            {"verified": is_verified, "copies": col("count")}
        ).select(
            "doc_id", "leaf", "subroot", "proof", "folded_root", "verified", "copies"
        )

    def with_proofs(self, docs: DataFrame) -> DataFrame:
        """Add a ``proof`` to each row, so recipients can check it with ``verify_proofs``.

        Unrecorded or modified rows get a null proof. Duplicate rows are kept and share one proof.
        """
        verified = self.verify(docs).filter("verified")
        proofs = verified.select("leaf", "proof").dropDuplicates(["leaf"])
        leaf = to_hex(leaf_digest(self.fields)).alias("leaf")
        joined = skew_join(
            docs.select(struct("*").alias("row"), leaf), proofs, "leaf", "left"
        )
        row_with_proof = col("row").withField("proof", col("proof"))
        return joined.select(row_with_proof.alias("row")).select("row.*")

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff a full copy against the recorded leaves. An empty result means an exact match.

        Proofs alone cannot detect missing or duplicated rows. Null is treated as a regular id.

        Returns:
            Each differing ``doc_id``, with ``n_missing`` recorded rows absent from the copy and
            ``n_foreign`` extra rows in the copy. A modified row counts once in each.
        """
        recorded = self._leaves("rows").select(
            "doc_id", "digest", lit(-1).alias("surplus")
        )
        combined = recorded.union(_compute_leaf_digests(docs, self.fields, lit(1)))
        surplus = col("surplus")
        net_counts = combined.groupBy("doc_id", "digest").agg(
            F.sum(surplus).alias("surplus")
        )
        return (
            net_counts.filter(surplus != 0)
            .groupBy("doc_id")
            .agg(
                F.sum(greatest(-surplus, lit(0))).alias("n_missing"),
                F.sum(greatest(surplus, lit(0))).alias("n_foreign"),
            )
        )

    def revise(
        self, folder: str, added: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Write an incrementally updated manifest to a new folder, without needing unchanged rows.

        The result matches ``write_manifest``, but only the added rows are read and hashed.

        Args:
            added: Rows to insert. Each gets a leaf, even if it is already recorded.
            removed: The ``doc_id`` values to delete before inserting. Null is a regular id.
        """
        retained = self._leaves("rows").drop("index")
        if removed is not None:
            removed_ids = removed.select(
                col("doc_id").cast("bigint").alias("gone")
            ).distinct()
            retained = retained.join(
                removed_ids, col("doc_id").eqNullSafe(col("gone")), "left_anti"
            )
        digests = retained.unionByName(
            _compute_leaf_digests(added, self.fields, _tree_name(self.group))
        )
        return _write_from_digests(
            digests, folder, self.fields, self.group, self._block_levels
        )

    def growth_since(self, previous: "Manifest") -> DataFrame:
        """Check whether each group has been append-only since a previous manifest.

        The two logs are compared at one position per set bit of the group's previous size.

        Returns:
            Each previous ``group`` with ``n_before``, ``n_now`` and ``only_appended``, which is
            false if any of its rows was modified or removed, or a new row sorts among them.
        """
        sizes = previous.row_log.sizes()
        node_key = ["tree", "position", "digest"]
        missing_peaks = previous.row_log.peaks(sizes).join(
            self.row_log.peaks(sizes), node_key, "left_anti"
        )
        old_sizes = sizes.toDF("tree", "n_before")
        new_sizes = self.row_log.sizes().toDF("tree", "n_now")
        joined = old_sizes.join(new_sizes, "tree", "left").join(
            missing_peaks.groupBy("tree").count(), "tree", "left"
        )
        return joined.fillna(0, "n_now").select(
            when(col("tree") != "", substr("tree", lit(2))).alias("group"),
            *("n_before", "n_now", isnull("count").alias("only_appended")),
        )

    def _prove(self, leaves: DataFrame) -> DataFrame:
        groups = self.group_log.prove(self._leaves("groups"))
        subroot_proofs = groups.select("group", "leaf", "proof").toDF(
            "tree", "subroot", "proof"
        )
        return self.row_log.prove(leaves, subroot_proofs)

    def _leaves(self, name: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}/leaves"
        )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    block_levels: int = 10,
) -> Manifest:
    """Write a manifest of all rows. The result does not depend on row order or partitioning.

    Null and empty fields hash differently, and texts are hashed in full regardless of length. The
    null group and null ids sort first, and groups are compared by their UTF-8 bytes. Rows with the
    same id are ordered by digest, and each duplicate row gets its own leaf.

    Args:
        folder: A new output folder. The summary is written last and is required for reading.
        fields: The columns hashed into each leaf, in order.
        group: The grouping column. Each distinct value gets its own tree.
        block_levels: Number of tree levels built per block. Does not affect the result.
    """
    if not fields or not 1 <= block_levels <= 16:
        raise InvalidSetting(
            "a leaf needs a field, and a block has from 1 to 16 levels"
        )
    return _write_from_digests(
        _compute_leaf_digests(docs, fields, _tree_name(group)),
        folder,
        fields,
        group,
        block_levels,
    )


def _write_from_digests(
    digests: DataFrame,
    folder: str,
    fields: Sequence[str],
    group: str,
    block_levels: int,
) -> Manifest:
    spark = digests.sparkSession

    def write_trees(name: str, leaves: DataFrame, order_by: list[str]) -> DataFrame:
        leaves = with_position(leaves, ["tree"], order_by).withColumnRenamed(
            "position", "index"
        )
        log = PostorderLog(spark, f"{folder}/{name}", block_levels)
        leaves_path = f"{folder}/{name}/leaves"
        side_by_side(
            spark,
            [lambda: log.write(leaves), lambda: leaves.write.parquet(leaves_path)],
        )
        return log.roots()

    # Materialize first: sorting samples its input, which would read and hash every text twice.
    subroots = write_trees(
        "rows", materialize(digests, "digests"), ["doc_id", "digest"]
    )
    top_leaves = subroots.toDF("group", "digest").withColumn("tree", lit("top"))
    write_trees("groups", top_leaves, ["group"]).select(
        to_hex(F.max("digest")).alias("root"),
        lit(list(fields)).alias("fields"),
        lit(group).alias("group"),
        lit(block_levels).alias("block_levels"),
    ).write.parquet(f"{folder}/summary")
    return Manifest(spark, folder)


def _tree_name(group: str) -> Column:
    """Return a group's tree name. The null group maps to the empty string, which sorts first."""
    return coalesce(concat(lit("="), col(group).cast("string")), lit("")).alias("tree")


def _compute_leaf_digests(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), leaf_digest(fields).alias("digest"), *extra_cols
    )
