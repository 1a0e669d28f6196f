"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items are placed, largest first, into the bin with the least free capacity that still fits them. A
bin that has just received an item remains the best fit for items of that size until it is full. A
run of equal-sized items can therefore be placed in one step, with the same result as one by one.
"""

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order. Sizes must be positive.
Histogram = Sequence[tuple[int, int]]


class Run(NamedTuple):
    """The bin assigned to the items in ``[first, stop)``, indexed in descending size order."""

    first: int
    stop: int
    bin: int


def pack(histogram: Histogram, capacity: int, n_fixed: int = 0) -> list[Run]:
    """Assign all items to bins, breaking ties by lowest bin index.

    An item that fits in no bin opens a new one. If ``n_fixed`` is set, that many bins are open
    from the start and the item goes into the least loaded bin instead.
    """
    open_bins = None
    n_bins = n_fixed
    n_placed = 0
    runs = []
    for bin_id in range(n_fixed):
        open_bins = _insert(open_bins, (capacity, bin_id))
    for size, n_remaining in histogram:
        size, n_remaining = int(size), int(n_remaining)
        while n_remaining:
            required_capacity = (
                min(size, _max_free_capacity(open_bins)) if n_fixed else size
            )
            best_fit, open_bins = _pop_ceiling(open_bins, (required_capacity, 0))
            free_capacity, bin_id = best_fit or (capacity, n_bins)
            n_assigned = min(n_remaining, max(1, free_capacity // size))
            if n_fixed or free_capacity > n_assigned * size:
                open_bins = _insert(
                    open_bins, (free_capacity - n_assigned * size, bin_id)
                )
            run_start = (
                runs.pop().first if runs and runs[-1].bin == bin_id else n_placed
            )
            n_bins = max(n_bins, bin_id + 1)
            n_placed = n_placed + n_assigned
            n_remaining = n_remaining - n_assigned
            runs.append(Run(run_start, n_placed, bin_id))
    return runs


def pack_evenly(histogram: Histogram, n_bins: int) -> list[Run]:
    """Balance items across ``n_bins`` bins sized to the mean load, excluding oversized items.

    This leaves no spare capacity, so no bin stays empty while another holds two items. Only the
    least loaded bin ever overflows, so loads differ by at most the size of the largest item.
    """
    return pack(histogram, compute_target_load(histogram, n_bins), n_bins)


def compute_target_load(histogram: Histogram, n_bins: int) -> int:
    """Return the mean bin load, rounded down, excluding bins that hold an item larger than it."""
    total_size = sum(int(size) * int(count) for size, count in histogram)
    for size, count in histogram:
        if int(size) * n_bins <= total_size:
            break
        total_size = total_size - int(size) * int(count)
        n_bins = n_bins - int(count)
    return total_size // n_bins


class _Node(NamedTuple):
    """A node in an AVL tree of open bins, keyed by (free capacity, bin index)."""

    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _max_free_capacity(tree: _Node) -> int:
    return _max_free_capacity(tree.right) if tree.right else tree.key[0]


def _pop_ceiling(
    tree: _Node | None, lower_bound: tuple[int, int]
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Return the smallest key >= ``lower_bound`` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        ceiling_key, right = _pop_ceiling(tree.right, lower_bound)
        return ceiling_key, (
            _rebalance(tree.left, tree.key, right) if ceiling_key else tree
        )
    ceiling_key, left = _pop_ceiling(tree.left, lower_bound)
    if ceiling_key:
        return ceiling_key, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, lower_bound)
    return tree.key, _rebalance(tree.left, successor, right) if successor else tree.left


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
