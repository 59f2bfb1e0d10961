"""Best-fit bin packing whose cost per item depends on the capacity, not on the number of bins.

See Ding et al., "Fewer truncations improve language modeling" (ICML 2024).
"""

from collections import defaultdict
from collections.abc import Sized


class BestFitPacker:
    """Pack items into fixed-capacity bins, choosing the bin that leaves the least free space.

    Bins are indexed by free space. A segment tree has a leaf for each amount of free space, and
    each node stores the maximum over the bins in its subtree, so one descent finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self.bins: list[list] = []
        self._capacity = capacity
        self._bins_by_room = defaultdict(list)
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)

    def add(self, item: Sized) -> None:
        """Add an item of size 1 to ``capacity``, opening a new bin if it fits in no existing one."""
        if not self.fit(item):
            self.bins.append([item])
            self._file(self.bins[-1], self._capacity - len(item))

    def fit(self, item: Sized) -> bool:
        """Try to add an item to an existing bin, and return whether it fit."""
        size, node = len(item), 1
        if self._most_room[node] < size:
            return False
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        free_space = node - self._leaves
        best_bin = self._bins_by_room[free_space].pop()
        if not self._bins_by_room[free_space]:
            self._set_leaf(free_space, 0)
        best_bin.append(item)
        self._file(best_bin, free_space - size)
        return True

    def _file(self, bin_items: list, free_space: int) -> None:
        if free_space:
            self._bins_by_room[free_space].append(bin_items)
            self._set_leaf(free_space, free_space)

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        tree = self._most_room
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
