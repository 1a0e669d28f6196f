"""Binary Merkle trees, each stored as a post-order log of its nodes.

A parent is the SHA-256 of its children's concatenated hex digests; an unpaired last node in a level
is hashed alone. A node's position is that of its last leaf plus its level, and the nodes before
leaf j form one perfect subtree per set bit of j. Every position therefore has a closed form, so
neither writers nor readers need pointers.

Leaves are grouped into aligned blocks, and each block's subtree is written as a contiguous range of
the log. The block roots are grouped the same way, recursively, to build the upper tree (``crown``).
"""

from binascii import hexlify
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    explode_outer,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from repolink.scaling import ship_package, skew_join, sparse_semi_join

_BLOCKS_SCHEMA = (
    "tree string, n_leaves bigint, block bigint, digests array<binary>, top binary"
)
_UPPER_NODES_SCHEMA = (
    "tree string, n_leaves bigint, level int, index bigint, digest binary"
)
_NODES_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "index": pa.int64(), "digest": pa.binary()})
)


def position(level: Column, index: Column) -> Column:
    """Return a node's position in the post-order log of a tree with ``n_leaves`` leaves."""
    last_leaf = least(_shift_left(index + 1, level), col("n_leaves")) - 1
    return 2 * last_leaf - bit_count(last_leaf) + level


def append_subtree(
    digests: Sequence[bytes], n_levels: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (level, index, digest) in post-order for the inputs and ``n_levels`` of ancestors."""
    stack = []
    for i, digest in enumerate(digests):
        level = 0
        index = i
        is_last = i == len(digests) - 1
        yield level, index, digest
        while level < n_levels and (index % 2 or is_last):
            digest = sha256(
                hexlify(stack.pop() + digest if index % 2 else digest)
            ).digest()
            level, index = level + 1, index // 2
            yield level, index, digest
        stack.append(digest)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the hex root digest from a hex leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_parent)


def to_hex(digest: Column) -> Column:
    return lower(F.hex(digest))


class PostorderLog:
    """Post-order logs of Merkle trees in one folder, in blocks of ``2 ** block_levels`` leaves."""

    def __init__(self, spark: SparkSession, folder: str, block_levels: int):
        self._spark = spark
        self._folder = folder
        self._block_levels = block_levels

    def write(self, leaves: DataFrame) -> None:
        """Build and write the trees from leaves with ``tree``, ``index`` and ``digest`` columns."""
        ship_package(self._spark)
        sizes = leaves.groupBy("tree").agg(count("*").alias("n_leaves"))
        subtrees = self._build(
            skew_join(self._aligned(leaves, "tree"), sizes, "tree"), 0
        )
        digests = col("nodes.digest").alias("digests")
        block_root = element_at(digests, -1).alias("top")
        blocks = subtrees.select("tree", "n_leaves", "block", digests, block_root)
        blocks.write.parquet(f"{self._folder}/blocks")

        max_height = self._blocks().agg(F.max(_tree_height())).first()[0] or 0
        block_root_level = least(_tree_height(), lit(self._block_levels))
        nodes = self._blocks().select(
            "tree", "n_leaves", block_root_level, "block", "top"
        )
        nodes = self._add_to_crown(nodes, 0)
        for base_level in range(self._block_levels, max_height, self._block_levels):
            inputs = nodes.where(
                (col("level") == base_level) & (_tree_height() > base_level)
            )
            subtrees = self._build(
                self._aligned(inputs, "tree", "n_leaves"), base_level
            )
            local_level = col("level")
            index = _shift_left(col("block"), self._block_levels - local_level) + col(
                "index"
            )
            ancestors = subtrees.select(
                "tree", "n_leaves", "block", inline("nodes")
            ).where(local_level > 0)
            ancestors = ancestors.select(
                "tree", "n_leaves", base_level + local_level, index, "digest"
            )
            nodes = self._add_to_crown(ancestors, base_level)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return (
            self._crown().where(col("level") == _tree_height()).select("tree", "digest")
        )

    def nodes(self) -> DataFrame:
        """Return every node's ``tree``, zero-based ``position`` and ``digest``."""
        non_root_digests = F.slice("digests", 1, size("digests") - 1)
        block_nodes = self._blocks().select(
            "*", posexplode(non_root_digests).alias("place", "digest")
        )
        block_nodes = block_nodes.withColumn(
            "position", self._block_start() + col("place")
        )
        return self._placed_crown().union(
            block_nodes.select("tree", "position", "digest")
        )

    def sizes(self) -> DataFrame:
        """Return the leaf count, ``n_leaves``, of each ``tree``."""
        return (
            self._crown()
            .where(col("level") == _tree_height())
            .select("tree", "n_leaves")
        )

    def peaks(self, sizes: DataFrame) -> DataFrame:
        """Return the roots of the perfect subtrees covering each ``tree``'s first ``n_leaves``.

        These nodes commit to exactly those leaves, and appending more leaves changes neither their
        positions nor their digests. The columns are the same as for ``nodes``.
        """
        level = col("level")
        n_subtrees = call_function("shiftright", col("n_leaves"), level)
        levels = sizes.withColumn("level", explode(sequence(lit(0), _tree_height())))
        peak_positions = levels.where(n_subtrees % 2 == 1).withColumn(
            "position", position(level, n_subtrees - 1)
        )
        return sparse_semi_join(self.nodes(), peak_positions, ["tree", "position"])

    def prove(
        self, targets: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add the hex ``leaf`` digest and inclusion ``proof`` for each ``tree`` and ``index``.

        A proof has one step per level, holding the ``left`` or ``right`` sibling in hex, or neither.
        Steps through the upper tree are shared by a block's leaves and looked up once. The rest are
        read from the block after the last shuffle, so per-leaf proofs are never shuffled.

        Args:
            root_proofs: For each ``tree``, a ``proof`` to append that continues from its root, and
                any other columns to add to its rows.
        """
        block_proofs = self._crown_proofs()
        if root_proofs is not None:
            block_proofs = skew_join(
                block_proofs, root_proofs.withColumnRenamed("proof", "onward"), "tree"
            )
            block_proofs = block_proofs.withColumn(
                "proof", concat("proof", "onward")
            ).drop("onward")
        index = col("index")

        def digest_at(log_position: Column) -> Column:
            return get("digests", (log_position - self._block_start()).cast("int"))

        steps = [
            _proof_step(
                node_index, digest_at(_sibling_position(lit(level), node_index))
            )
            for level in range(self._block_levels)
            for node_index in [shiftright(index, level)]
        ]
        proof_columns = {
            "leaf": to_hex(digest_at(position(lit(0), index))),
            "proof": concat(F.slice(array(*steps), 1, _tree_height()), "proof"),
        }
        keyed_targets = targets.withColumn(
            "block", shiftright(index, self._block_levels)
        )
        blocks = self._blocks().drop("top").join(block_proofs, ["tree", "block"])
        joined = skew_join(keyed_targets, blocks, ["tree", "block"], "left")
        return joined.withColumns(proof_columns).drop("block", "n_leaves", "digests")

    def _aligned(self, nodes: DataFrame, *keys: str) -> DataFrame:
        """Collect digests in index order into ``inputs`` arrays of at most one block each."""
        block = shiftright("index", self._block_levels).alias("block")
        sorted_nodes = sort_array(collect_list(struct("index", "digest")))
        return nodes.groupBy(*keys, block).agg(sorted_nodes["digest"].alias("inputs"))

    def _build(self, blocks: DataFrame, base_level: int) -> DataFrame:
        @arrow_udf(from_arrow_type(_NODES_TYPE))
        def build(inputs: pa.Array, n_levels: pa.Array) -> pa.Array:
            subtrees = (
                pa.array(
                    [list(append_subtree(digests.as_py(), height.as_py()))], _NODES_TYPE
                )
                for digests, height in zip(inputs, n_levels)
            )
            return pa.concat_arrays([pa.array([], _NODES_TYPE), *subtrees])

        n_levels = least(_tree_height() - base_level, lit(self._block_levels))
        return blocks.withColumn("nodes", build("inputs", n_levels))

    def _crown_proofs(self) -> DataFrame:
        """Return the ``proof`` from the root of each ``block`` to the root of its tree."""
        level = col("level")
        base_level = lit(self._block_levels)
        node_index = call_function("shiftright", col("block"), level - base_level)
        levels = explode_outer(
            when(_tree_height() > base_level, sequence(base_level, _tree_height() - 1))
        )
        lookups = self._blocks().select(
            "tree", "n_leaves", "block", levels.alias("level")
        )
        lookups = lookups.withColumn("position", _sibling_position(level, node_index))
        step = when(
            level.isNotNull(),
            struct(level, _proof_step(node_index, col("digest")).alias("step")),
        )
        return (
            skew_join(lookups, self._placed_crown(), ["tree", "position"], "left")
            .groupBy("tree", "block")
            .agg(sort_array(collect_list(step))["step"].alias("proof"))
        )

    def _block_start(self) -> Column:
        return position(lit(0), shiftleft("block", self._block_levels))

    def _add_to_crown(self, nodes: DataFrame, base_level: int) -> DataFrame:
        path = f"{self._folder}/crown/above-{base_level}"
        nodes.toDF("tree", "n_leaves", "level", "index", "digest").write.parquet(path)
        return self._spark.read.schema(_UPPER_NODES_SCHEMA).parquet(path)

    def _blocks(self) -> DataFrame:
        return self._spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self._folder}/blocks")

    def _crown(self) -> DataFrame:
        reader = self._spark.read.schema(_UPPER_NODES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder}/crown")

    def _placed_crown(self) -> DataFrame:
        log_position = position(col("level"), col("index")).alias("position")
        return self._crown().select("tree", log_position, "digest")


def _tree_height() -> Column:
    n_leaves = col("n_leaves")
    return when(n_leaves > 1, length(F.bin(n_leaves - 1))).otherwise(0)


def _shift_left(value: Column, n_bits: Column) -> Column:
    return call_function("shiftleft", value, n_bits)


def _sibling_position(level: Column, index: Column) -> Column:
    """Return the log position of a node's sibling, or null for an unpaired last node."""
    sibling = index.bitwiseXOR(1)
    return when(_shift_left(sibling, level) < col("n_leaves"), position(level, sibling))


def _proof_step(index: Column, sibling: Column) -> Column:
    is_right_child = index % 2 == 1
    left, right = (
        when(condition, to_hex(sibling))
        for condition in (is_right_child, ~is_right_child)
    )
    return struct(left.alias("left"), right.alias("right"))
