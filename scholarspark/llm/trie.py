"""Task-local step of the Hamming-distance self-join: pairwise traversal of binary trie nodes."""

import numpy as np

BITS = 64

_PAIRS_PER_BATCH = 1 << 16
_PREFIX_MASKS = np.array(
    [(1 << BITS) - (1 << (BITS - depth)) for depth in range(BITS + 1)], np.uint64
)


class TrieForest:
    """Path-compressed binary tries, one for each run of sorted, distinct keys.

    Node ``n`` covers ``keys[low[n]:high[n]]``, which share their first ``depth[n]`` bits. Its children are
    ``child[n]`` and ``child[n] + 1``. Root nodes are stored first, in run order.
    """

    def __init__(self, keys: np.ndarray, run_starts: np.ndarray):
        self.keys = keys
        self.low, self.high, self.child, self.run = np.zeros(
            (4, 2 * len(keys) - len(run_starts)), np.int32
        )
        self.depth = np.full(len(self.low), BITS, np.uint8)
        self._count = 0
        self._add(
            run_starts, np.append(run_starts[1:], len(keys)), np.arange(len(run_starts))
        )
        for depth in range(BITS):
            if len(internal_nodes := np.flatnonzero(self.depth == depth)):
                self._split(internal_nodes, depth)

    def sibling_pairs(self, run_mask: np.ndarray) -> np.ndarray:
        """Return all sibling node pairs in the selected runs. Any two keys in a run diverge at exactly one pair."""
        left_child = self.child[(self.depth < BITS) & run_mask[self.run]]
        return np.stack([left_child, left_child + 1])

    def connect(self, pairs: np.ndarray, max_distances: np.ndarray) -> np.ndarray:
        """Link matching keys under the node ``pairs`` and return the lowest key index in each key's component.

        A pair is pruned once the Hamming distance of its prefixes exceeds ``max_distances[depth]``. It is also
        pruned if all its keys are already connected, which skips most pairs in dense near-duplicate clusters.
        """
        roots = np.arange(len(self.keys))
        components = self._groups(roots)
        prefixes = self.keys[self.low]
        stack, edges, pending_count = [pairs], [], 0
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            depth = np.minimum(self.depth[left], self.depth[right])
            distances = np.bitwise_count(
                (prefixes[left] ^ prefixes[right]) & _PREFIX_MASKS[depth]
            )
            is_candidate = (distances <= max_distances[depth]) & (
                components[left] != components[right]
            )
            edges.append(self.low[pairs[:, is_candidate & (depth == BITS)]])
            pending_count += edges[-1].shape[1]

            left, right = pairs[:, is_candidate & (depth < BITS)]
            if len(left):
                shallower, deeper = np.where(
                    self.depth[left] <= self.depth[right], [left, right], [right, left]
                )
                stack.append(
                    np.hstack(
                        [
                            [self.child[shallower], deeper],
                            [self.child[shallower] + 1, deeper],
                        ]
                    )
                )
            if 8 * pending_count > len(roots) or not stack:
                roots = _union_components(roots, *np.hstack(edges))
                components = self._groups(roots)
                edges = []
                pending_count = 0
        return roots

    def _add(self, low: np.ndarray, high: np.ndarray, run: np.ndarray) -> None:
        new_nodes = slice(self._count, self._count + len(low))
        diff_mask = self.keys[low] ^ self.keys[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> shift
        self.low[new_nodes], self.high[new_nodes], self.run[new_nodes] = low, high, run
        self.depth[new_nodes] = BITS - np.bitwise_count(diff_mask)
        self._count = new_nodes.stop

    def _split(self, nodes: np.ndarray, depth: int) -> None:
        cumulative_ones = np.append(
            0, np.cumsum(self.keys >> (BITS - 1 - depth) & 1, dtype=np.int64)
        )
        low, high = self.low[nodes], self.high[nodes]
        middle = high - (cumulative_ones[high] - cumulative_ones[low])
        self.child[nodes] = self._count + 2 * np.arange(len(nodes))
        self._add(
            np.ravel([low, middle], "F"),
            np.ravel([middle, high], "F"),
            np.repeat(self.run[nodes], 2),
        )

    def _groups(self, roots: np.ndarray) -> np.ndarray:
        """Return the component root shared by each node's keys, or a unique negative ID if their roots differ."""
        changes = np.cumsum(np.diff(roots, prepend=0) != 0)
        same_component = changes[self.low] == changes[self.high - 1]
        return np.where(same_component, roots[self.low], -1 - np.arange(len(self.low)))


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``/``right`` pair using union-find and return each key's root."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
