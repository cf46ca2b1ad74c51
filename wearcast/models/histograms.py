"""NumPy kernels for histogram-based regression trees. Histogram size depends only on the number of features.

A node's histogram has one complex cell per feature and bin: the total weight of the node's rows in that bin, plus
``1j`` times their target sum. Spark distributes the rows and sums the histograms (see :mod:`wearcast.models.binned`).
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

N_BINS = 32
# A tree is an array of nodes, root first. Rows at or below the threshold go left, and a leaf points to itself.
NODE_DTYPE = np.dtype(
    [("depth", "i2"), ("value", "f8"), ("left", "i4"), ("right", "i4")]
    + [("feature", "i4"), ("threshold", "f8"), ("gain", "f8")]
)

# A batch of rows: packed bin indices (see ``bin_and_pack``), targets and key hashes.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A node's tree index and path from the root. Each split on the path is (feature, highest left bin, is_left).
NodeAddress = tuple[int, tuple[tuple[int, int, bool], ...]]

_NODES_PER_PASS = 256
# Chunks of this size fit in the CPU cache.
_CHUNK_SIZE = 4096
_BIN_BITS = (N_BINS - 1).bit_length()
# With up to this many nodes, a node index and two bin indices fit in 16 bits.
_NODES_PER_COUNT = 2**16 // N_BINS**2
# Minimum rows per node for a joint histogram of two or three features to save more than marginalizing it costs.
_MIN_ROWS_FOR_TWO = 400
_MIN_ROWS_FOR_THREE = 16_000
# One aggregation for all trees that share a node costs about as much as separate ones for this many trees,
# plus a fixed overhead of this many rows.
_SHARING_TREES, _SHARING_ROWS = 12, 40_000
# Shared nodes are sorted in chunks of up to this many rows, so that their weights fit in the CPU cache.
_SORTED_ROWS = 65_536
# Minimum rows for a chunk to be sorted by two features at once.
_MIN_SORTED_ROWS_FOR_TWO = 12_000
_MAX_RUN_ROWS = 128
# Poisson(1) CDF scaled to 64 bits. A row is sampled once for each threshold that its mixed hash exceeds.
_POISSON_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]) * 2**64
).astype(np.uint64)


def to_matrix(features: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def compute_cut_points(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``N_BINS`` quantile bins, midway between adjacent values. Unused edges are infinite."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    cuts = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > N_BINS:
        midranks = counts.cumsum() - counts / 2
        cut_indices = [0]
        for index in np.searchsorted(
            midranks, counts.sum() * np.arange(1, N_BINS) / N_BINS, "right"
        ):
            cut_indices.append(max(index, cut_indices[-1] + 1))
        cuts = cuts[[index - 1 for index in cut_indices[1:] if index < len(distinct)]]
    return np.append(cuts, np.full(N_BINS - len(cuts), np.inf))


def bin_and_pack(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bin ``features`` and bit-pack them into a pair of uint16 arrays per six features, zero-padding the last pair."""
    # With so few edges, comparing against all of them beats a binary search, which suffers branch mispredictions.
    masks = (
        np.ascontiguousarray(values) <= edges[:-1, None]
        for edges, values in zip(cuts, features.T, strict=True)
    )
    return _pack_bins(
        [N_BINS - 1 - mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in masks]
    )


def predict_trees(trees: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' predictions for each row of ``features``."""
    totals = np.zeros(len(features))
    for start in range(0, len(features), _CHUNK_SIZE):
        chunk = features[start : start + _CHUNK_SIZE].ravel()
        offsets = np.arange(0, len(chunk), features.shape[1])
        for tree in trees:
            children = (
                np.column_stack([tree["right"], tree["left"]]).ravel().astype(np.intp)
            )
            feature = tree["feature"].astype(np.intp)
            idx = np.zeros(len(offsets), np.intp)
            for _ in range(tree["depth"].max()):
                idx = children.take(
                    2 * idx
                    + (
                        chunk.take(offsets + feature.take(idx))
                        <= tree["threshold"].take(idx)
                    )
                )
            totals[start : start + _CHUNK_SIZE] += tree["value"].take(idx)
    return totals


def compute_residuals(
    block: Block, trees: Sequence[np.ndarray], groups: Sequence[np.ndarray] = ()
) -> Block:
    """Subtract the predictions of ``trees`` from the block's targets, only for the rows in ``groups`` if given."""
    if not trees:
        return block
    pairs, targets, hashes = block
    residuals = targets.copy()
    is_selected = np.full(len(targets), not groups)
    for rows in groups:
        is_selected[rows] = True
    selected_rows = np.flatnonzero(is_selected)
    for tree in trees:
        rows_by_node = {0: selected_rows}
        for node, (_, value, left, right, feature, cut, _) in enumerate(tree.tolist()):
            if left == node:
                residuals[rows_by_node.pop(node)] -= value
            else:
                rows_by_node[left], rows_by_node[right] = _divided(
                    pairs, rows_by_node.pop(node), feature, int(cut)
                )
    return pairs, residuals, hashes


def concat_blocks(blocks: Iterable[Block]) -> Block:
    return tuple(
        np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True)
    )


def regrouped(blocks: Iterable[Block], min_bytes: float) -> Iterator[Block]:
    """Coalesce consecutive blocks until each reaches ``min_bytes``. The last block may be smaller."""
    pending, n_bytes = [], 0
    for block in blocks:
        pending.append(block)
        n_bytes += sum(arr.nbytes for arr in block)
        if n_bytes >= min_bytes:
            yield concat_blocks(pending) if len(pending) > 1 else block
            pending, n_bytes = [], 0
    if pending:
        yield concat_blocks(pending) if len(pending) > 1 else pending[0]


def pieces(block: Block, n_bytes: float) -> Iterator[Block]:
    """Split a block into chunks of ``n_bytes``, rounded up to whole rows. The last chunk may be smaller."""
    n_rows = _rows_for_bytes(n_bytes, block)
    for start in range(0, len(block[1]), n_rows):
        yield tuple(arr[..., start : start + n_rows].copy() for arr in block)


def iter_buffered_blocks(blocks: Iterable[Block], n_bytes: float) -> Iterator[Block]:
    """Rebatch rows into blocks of up to ``n_bytes``. The buffer is reused, so each block is overwritten by the next."""
    buffer, offset = None, 0
    for block in blocks:
        buffer = buffer or [
            np.empty((*arr.shape[:-1], _rows_for_bytes(n_bytes, block)), arr.dtype)
            for arr in block
        ]
        while n_rows := min(len(block[1]), len(buffer[1]) - offset):
            for dest, arr in zip(buffer, block, strict=True):
                dest[..., offset : offset + n_rows] = arr[..., :n_rows]
            block, offset = [arr[..., n_rows:] for arr in block], offset + n_rows
            if offset == len(buffer[1]):
                yield tuple(buffer)
                offset = 0
    if offset:
        yield tuple(dest[..., :offset] for dest in buffer)


def deduplicate_features(block: Block) -> tuple[Block, np.ndarray]:
    """Drop features whose bins duplicate an earlier feature's. Return the new block and the retained feature indices.

    Ties go to the first feature, so no tree grown on these rows alone would split on a duplicate.
    """
    pairs, seen = block[0], {}
    for feature in range(3 * len(pairs)):
        seen.setdefault(
            _unpack_bins(pairs[feature // 3], feature).astype(np.uint8).tobytes(),
            feature,
        )
    return (
        _pack_bins([np.frombuffer(bins, np.uint8) for bins in seen]),
        *block[1:],
    ), np.array(list(seen.values()))


def of_nodes(
    block: Block,
    nodes: Sequence[NodeAddress],
    bootstrap: bool = False,
    after: Sequence[np.ndarray] = (),
) -> np.ndarray:
    """Build each node's histogram from the block's rows, using the residuals of the trees in ``after`` as targets.

    With ``bootstrap``, each tree draws its own row weights. The larger the training set, the more trees in a forest
    share the same splits, so the rows on a shared path are routed and aggregated once for all of those trees.
    """
    pairs, targets, hashes = block
    totals = np.empty((len(nodes), 3 * len(pairs), N_BINS), complex)
    pending = []

    def flush_pending() -> None:
        indices, groups, weights = zip(*pending, strict=True)
        totals[list(indices)] = list(
            _count(pairs, weights, compute_residuals(block, after, groups)[1], groups)
        )
        pending.clear()

    for indices, rows in _route_rows(pairs, [path for _, path in nodes]):
        tree_ids = [nodes[i][0] for i in indices]
        if bootstrap and (len(tree_ids) - _SHARING_TREES) * len(rows) >= _SHARING_ROWS:
            totals[indices] = _build_shared_histograms(
                compute_residuals(block, after, [rows]), rows, tree_ids
            )
            continue
        for i, tree in zip(indices, tree_ids, strict=True):
            pending.append(
                (
                    i,
                    *(
                        _bootstrap_sample(hashes, rows, tree)
                        if bootstrap
                        else (rows, np.ones(len(rows), np.uint8))
                    ),
                )
            )
            if (
                len(pending) == _NODES_PER_COUNT
                or sum(len(group) for _, group, _ in pending) > len(targets) / 2
            ):
                flush_pending()
    if pending:
        flush_pending()
    return totals


def pack(histogram: np.ndarray) -> tuple:
    """Encode a histogram as a bitmap and its non-empty cells, using the smallest lossless dtypes."""
    non_empty = histogram.real > 0
    cells = histogram[non_empty]
    return (
        np.packbits(non_empty),
        _downcast_lossless(cells.real.copy()),
        _downcast_lossless(cells.imag.copy()),
    )


def unpack(packed: tuple) -> np.ndarray:
    bitmap, weights, sums = packed
    histogram = np.zeros(8 * len(bitmap), complex)
    cells = weights.astype(complex)
    cells.imag = sums
    histogram[np.unpackbits(bitmap).view(bool)] = cells
    return histogram.reshape(-1, N_BINS)


def sum_histograms(partials: Iterable[tuple[int, tuple]]) -> dict[int, np.ndarray]:
    """Sum packed histograms by key."""
    totals = {}
    for key, packed in partials:
        totals[key] = totals.get(key, 0) + unpack(packed)
    return totals


def iter_histogram_sums(partials: Iterable[tuple[int, tuple]]) -> Iterator[np.ndarray]:
    """Yield the same sums as :func:`sum_histograms` in ascending key order, unpacking lazily."""
    for _, group in groupby(sorted(partials, key=itemgetter(0)), itemgetter(0)):
        yield sum(unpack(packed) for _, packed in group)


def max_nodes_per_pass(n_bytes: int, n_features: int) -> int:
    """Return how many node histograms fit in ``n_bytes``, but at least ``_NODES_PER_PASS``."""
    node_bytes = 6 * math.ceil(n_features / 6) * N_BINS * np.dtype(complex).itemsize
    return max(n_bytes // node_bytes, _NODES_PER_PASS)


def grow_trees(
    n_trees: int,
    max_depth: int,
    compute_histograms: Callable[[list[NodeAddress]], Iterable[np.ndarray]],
    nodes_per_pass: int = _NODES_PER_PASS,
) -> list[np.ndarray]:
    """Grow trees with bin indices as thresholds, calling ``compute_histograms`` on batches of nodes.

    Only the lower-weight child's histogram is computed; its sibling's is derived by subtraction from the parent's.
    """
    trees = [[None] for _ in range(n_trees)]
    pending = [(tree, ((), 0), None, None) for tree in range(n_trees)]

    def make_leaf(depth: int, total: complex, node: int) -> tuple:
        return (
            depth,
            total.imag / total.real if total.real else np.nan,
            node,
            node,
            0,
            0.0,
            0.0,
        )

    def split_node(tree: int, path: tuple, node: int, histogram: np.ndarray) -> None:
        nodes = trees[tree]
        depth = len(path)
        child = len(trees[tree])
        gain, feature, cut, left, right = _find_best_split(histogram)
        nodes[node] = make_leaf(depth, left + right, node)
        if gain > 0 and depth < max_depth:
            nodes[node] = (*nodes[node][:2], child, child + 1, feature, cut, gain)
            nodes += [
                make_leaf(depth + 1, left, child),
                make_leaf(depth + 1, right, child + 1),
            ]
            if depth + 1 < max_depth:
                children = [
                    ((*path, (feature, cut, True)), child),
                    ((*path, (feature, cut, False)), child + 1),
                ]
                pending.append(
                    (
                        tree,
                        *(children if left.real <= right.real else children[::-1]),
                        pack(histogram),
                    )
                )

    while pending:
        # Process the deepest nodes first to bound the parent histograms held in memory. Equal paths stay adjacent.
        pending.sort(key=lambda entry: (len(entry[1][0]), entry[1][0]))
        batch = pending[-nodes_per_pass:]
        del pending[-nodes_per_pass:]
        histograms = compute_histograms(
            [(tree, path) for tree, (path, _), _, _ in batch]
        )
        for (tree, smaller_child, larger_child, parent), histogram in zip(
            batch, histograms, strict=True
        ):
            split_node(tree, *smaller_child, histogram)
            if larger_child:
                split_node(tree, *larger_child, unpack(parent) - histogram)
    return [_to_level_order(np.array(nodes, NODE_DTYPE)) for nodes in trees]


def prune_tree(tree: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the tree truncated to ``max_depth``, with the nodes at that depth turned into leaves."""
    within_depth = tree["depth"] <= max_depth
    nodes = tree[within_depth]
    new_indices = within_depth.cumsum() - 1
    leaves = np.flatnonzero(nodes["depth"] == max_depth)
    for child in ("left", "right"):
        nodes[child] = new_indices[nodes[child]]
        nodes[child][leaves] = leaves
    for field in ("feature", "threshold", "gain"):
        nodes[field][leaves] = 0
    return nodes


def round_to_step(values: np.ndarray, step: float) -> np.ndarray:
    return np.round(values / step) * step


def _find_best_split(histogram: np.ndarray) -> tuple[float, int, int, complex, complex]:
    """Return the best split's squared error reduction, feature, bin and child totals. Ties go to the first split."""
    left = histogram.cumsum(axis=1)
    left_weights = left.real.copy()
    left_sums = left.imag.copy()
    right_weights = left_weights[:, -1:] - left_weights
    weight_products = left_weights * right_weights
    weight_products[weight_products == 0] = np.inf
    gains = (
        left_sums * right_weights - (left_sums[:, -1:] - left_sums) * left_weights
    ) ** 2 / weight_products
    best = divmod(int(gains.argmax()), N_BINS)
    return (
        gains[best] / max(left_weights[0, -1], 1),
        *best,
        left[best],
        left[best[0], -1] - left[best],
    )


def _to_level_order(tree: np.ndarray) -> np.ndarray:
    """Renumber the tree's nodes in breadth-first order, regardless of the order in which they were grown."""
    children = tree[["left", "right"]].tolist()
    order = [0]
    for node in order:
        order.extend(child for child in children[node] if child != node)
    nodes = tree[order]
    new_indices = np.argsort(order)
    for child in ("left", "right"):
        nodes[child] = new_indices[nodes[child]]
    return nodes


def _rows_for_bytes(n_bytes: float, block: Block) -> int:
    return math.ceil(n_bytes / sum(arr[..., :1].nbytes for arr in block))


def _pack_bins(bins: Sequence[np.ndarray]) -> np.ndarray:
    pairs = np.zeros((2 * math.ceil(len(bins) / 6), len(bins[0])), np.uint16)
    for feature, feature_bins in enumerate(bins):
        pairs[feature // 3] |= feature_bins.astype(np.uint16) << _shift(feature)
    return pairs


def _shift(feature: int) -> int:
    return _BIN_BITS * (2 - feature % 3)


def _unpack_bins(words: np.ndarray, feature: int) -> np.ndarray:
    return (words >> _shift(feature)) & (N_BINS - 1)


def _joint_bins(
    first: np.ndarray, second: np.ndarray, width: int
) -> Sequence[np.ndarray]:
    """Repack the six features of a packed pair into one array of joint bin indices per ``width`` features."""
    if width == 3:
        return first, second
    if width == 2:
        return (
            first >> _BIN_BITS,
            (_unpack_bins(first, 2) << _BIN_BITS) | _unpack_bins(second, 0),
            second & (N_BINS**2 - 1),
        )
    return [
        _unpack_bins(words, feature)
        for words in (first, second)
        for feature in range(3)
    ]


def _divided(
    pairs: np.ndarray, rows: np.ndarray, feature: int, cut: int
) -> tuple[np.ndarray, np.ndarray]:
    is_left = _unpack_bins(pairs[feature // 3].take(rows, mode="wrap"), feature) <= cut
    return rows.compress(is_left), rows.compress(~is_left)


def _route_rows(
    pairs: np.ndarray, paths: Sequence[tuple]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each distinct path's indices in ``paths`` and the rows that follow it. Shared splits are evaluated once."""
    cache = {(): np.arange(pairs.shape[1])}
    for path, indices in groupby(
        sorted(range(len(paths)), key=paths.__getitem__), paths.__getitem__
    ):
        cache = {
            prefix: rows
            for prefix, rows in cache.items()
            if not prefix or prefix[:-1] == path[: len(prefix) - 1]
        }
        for depth, (feature, cut, _) in enumerate(path):
            if path[: depth + 1] not in cache:
                left, right = (
                    (*path[:depth], (feature, cut, is_left))
                    for is_left in (True, False)
                )
                cache[left], cache[right] = _divided(
                    pairs, cache[path[:depth]], feature, cut
                )
        yield list(indices), cache[path]


def _build_shared_histograms(
    block: Block, rows: np.ndarray, tree_ids: Sequence[int]
) -> np.ndarray:
    """Build one histogram per tree over the same ``rows``, weighted by that tree's bootstrap sample."""
    pairs, targets, hashes = block
    totals = np.zeros((3 * len(pairs), N_BINS, 2, len(tree_ids)))
    for chunk in np.array_split(rows, math.ceil(len(rows) / _SORTED_ROWS)):
        factors, weights = _factors_and_weights(
            targets.take(chunk), hashes.take(chunk), tree_ids
        )
        width = 1 + (len(chunk) >= _MIN_SORTED_ROWS_FOR_TWO)
        for pair_start in range(0, len(pairs), 2):
            first, second = (
                words.take(chunk, mode="wrap")
                for words in pairs[pair_start : pair_start + 2]
            )
            for index, bins in enumerate(_joint_bins(first, second, width)):
                feature = 3 * pair_start + width * index
                totals[feature : feature + width] += _products_by_bin(
                    bins, width, factors, weights
                )
    return (totals[:, :, 0] + 1j * totals[:, :, 1]).transpose(2, 0, 1)


def _factors_and_weights(
    targets: np.ndarray, hashes: np.ndarray, tree_ids: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return each row's ``(1, target)`` factors and per-tree weights, with a zero-weight padding row appended."""
    counts = [_bootstrap_counts(hashes, tree) for tree in tree_ids]
    abs_y = np.abs(targets)
    # Single precision is faster, and exact for integer sums of up to 24 bits.
    fits_float32 = (
        np.array_equal(abs_y, abs_y.round())
        and max(abs_y.sum(), *(abs_y @ c for c in counts)) <= 2**24
    )
    factors = np.ones((len(targets) + 1, 2), np.float32 if fits_float32 else np.float64)
    weights = np.zeros((len(targets) + 1, len(tree_ids)), np.uint8)
    factors[:-1, 1], weights[:-1] = targets, np.transpose(counts)
    return factors, weights


def _products_by_bin(
    bins: np.ndarray, width: int, factors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``factors.T @ weights`` per bin for each of the ``width`` features encoded in ``bins``.

    Rows are sorted into equal-length runs with the same joint bin, so that one batched matmul handles many runs.
    Incomplete runs are padded with the zero-weight last row.
    """
    counts = np.bincount(bins)
    # Longer runs need more padding, while shorter runs leave more partial products to sum.
    run_length = min(
        round(4 * math.sqrt(len(bins) / np.count_nonzero(counts))), _MAX_RUN_ROWS
    )
    padded_bins = np.append(
        bins, np.arange(len(counts), dtype=bins.dtype).repeat(-counts % run_length)
    )
    runs = (
        padded_bins.astype(np.min_scalar_type(len(counts)))
        .argsort(kind="stable")
        .reshape(-1, run_length)
    )
    run_factors = factors.take(runs, axis=0, mode="clip").transpose(0, 2, 1)
    products = np.empty((len(runs), 2, weights.shape[1]), factors.dtype)
    batch_size = math.ceil(16 * _CHUNK_SIZE / (run_length * weights.shape[1]))
    for start in range(0, len(runs), batch_size):
        batch = slice(start, start + batch_size)
        run_weights = weights.take(runs[batch], axis=0, mode="clip").astype(
            factors.dtype
        )
        np.matmul(run_factors[batch], run_weights, out=products[batch])
    run_bins = np.transpose(
        np.unravel_index(padded_bins.take(runs[:, 0]), (N_BINS,) * width)
    )
    one_hot = np.eye(N_BINS, dtype=factors.dtype).take(run_bins, axis=0)
    return (one_hot.reshape(len(runs), -1).T @ products.reshape(len(runs), -1)).reshape(
        width, N_BINS, 2, -1
    )


def _count(
    pairs: np.ndarray,
    weights: Sequence[np.ndarray],
    targets: np.ndarray,
    groups: Sequence[np.ndarray],
) -> Iterator[np.ndarray]:
    """Build a weighted histogram for each group of rows, reading each array in ``pairs`` once for all groups."""
    order = np.argsort(list(map(len, groups)))
    batches = list(_batch_groups([len(groups[group]) for group in order]))
    rows = np.concatenate([groups[group] for group in order])
    cells, unit = _cells(
        np.concatenate([weights[group] for group in order]), targets.take(rows)
    )
    totals = np.empty((3 * len(pairs), len(groups), N_BINS), cells.dtype)
    is_full_scan = len(groups) == 1 and len(rows) == len(targets)
    ones = np.ones(N_BINS**2, cells.dtype)
    for pair_start in range(0, len(pairs), 2):
        pair = pairs[pair_start : pair_start + 2]
        # Copying prefetches the array sequentially. All indices are in range, and wrapping beats a bounds check.
        first, second = (
            pair
            if is_full_scan
            else (words.copy().take(rows, mode="wrap") for words in pair)
        )
        for width, group_slice, row_slice, offsets in batches:
            batch_totals = totals[3 * pair_start : 3 * pair_start + 6, group_slice]
            n_groups = batch_totals.shape[1]
            for index, bins in enumerate(
                _joint_bins(first[row_slice], second[row_slice], width)
            ):
                joint = _scatter_add(
                    bins + offsets if n_groups > 1 else bins,
                    cells[row_slice],
                    n_groups * N_BINS**width,
                )
                _marginalize(
                    joint, ones, batch_totals[width * index : width * (index + 1)]
                )
    return (_as_histogram(totals[:, index].copy(), unit) for index in order.argsort())


def _cells(weights: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Return each row's histogram contribution, and the weight's scale factor if encoded as a float (else ``None``).

    Floats sum faster than complex numbers. They are used when targets are integers and the weight and target sums
    fit in 53 bits together.
    """
    weighted_targets = weights * targets
    unit = 2.0 ** (math.frexp(min(np.abs(weighted_targets).sum(), 2**53))[1] + 1)
    if unit * (int(weights.sum()) + 1) <= 2**53 and np.array_equal(
        targets, targets.round()
    ):
        return unit * weights + weighted_targets, unit
    return weights + 1j * weighted_targets, None


def _as_histogram(cells: np.ndarray, unit: float | None) -> np.ndarray:
    if not unit:
        return cells
    weights = np.rint(cells / unit)
    histogram = weights.astype(complex)
    histogram.imag = cells - unit * weights
    return histogram


def _batch_groups(
    sizes: Sequence[int],
) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
    """Split groups into batches that are aggregated together. ``sizes`` must be in ascending order.

    Each batch is (features per joint histogram, group slice, row slice, cell offset of each row).
    """
    n_small = bisect_left(sizes, _MIN_ROWS_FOR_THREE)
    # A joint histogram of three features fills the CPU cache, so each large group gets its own batch.
    for start, stop in pairwise([0, *range(max(n_small, 1), len(sizes) + 1)]):
        group_sizes = sizes[start:stop]
        first_row = sum(sizes[:start])
        width = (
            3
            if start >= n_small
            else 1 + (sum(group_sizes) >= _MIN_ROWS_FOR_TWO * len(group_sizes))
        )
        offsets = (
            np.arange(len(group_sizes), dtype=np.uint16) * N_BINS**width
        ).repeat(group_sizes)
        yield width, slice(start, stop), slice(
            first_row, first_row + len(offsets)
        ), offsets


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    if values.dtype != complex:
        return np.bincount(indices, values, size)
    sums = np.zeros(size, complex)
    np.add.at(sums, indices, values)
    return sums


def _marginalize(joint: np.ndarray, ones: np.ndarray, totals: np.ndarray) -> None:
    """Write the marginals of each group's joint histogram to ``totals``, indexed by feature, group and bin."""
    for marginal in totals[:-1]:
        cells = joint.reshape(*marginal.shape, -1)
        # Multiplying by a vector of ones is several times faster than summing along a short axis.
        marginal[:], joint = cells @ ones[: cells.shape[2]], ones[:N_BINS] @ cells
    totals[-1] = joint.reshape(-1, N_BINS)


def _bootstrap_sample(
    hashes: np.ndarray, rows: np.ndarray, tree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subset of ``rows`` in a tree's bootstrap sample, with their sample counts."""
    weights = _bootstrap_counts(hashes.take(rows), tree)
    sampled = np.flatnonzero(weights > 0)
    return rows.take(sampled), weights.take(sampled)


def _bootstrap_counts(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, drawn from Poisson(1) using SplitMix64 of its hash."""
    thresholds = _POISSON_THRESHOLDS[:, None]
    counts = np.empty(len(hashes), np.uint8)
    for start in range(0, len(hashes), 4 * _CHUNK_SIZE):
        mixed = hashes[start : start + 4 * _CHUNK_SIZE] + np.uint64(
            (tree + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed ^= mixed >> np.uint64(shift)
            mixed *= np.uint64(multiplier)
        counts[start : start + len(mixed)] = (
            (mixed > thresholds).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
    return counts


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (
            values.astype(dtype)
            for dtype in (np.uint8, np.uint16, np.float32, np.float64)
        )
        return next(
            candidate for candidate in candidates if np.array_equal(candidate, values)
        )
