"""Signature trees for an exact Jaccard similarity join of the sets within one task.

Each token shared by at least two sets is assigned a bit. A leaf holds one set's bitmap, and an
internal node holds the OR of its children's bitmaps and their size bounds. Two trees are traversed
together, and a node pair is pruned if the upper bound on its overlap is too small. For two leaves
that bound is the exact overlap, so no separate verification is needed.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np


@dataclass(eq=False)
class Node:
    """A subtree of sets: their shared-token bitmap, minimum size and maximum shared-token count."""

    bitmap: int
    least_size: int
    most_shared: int
    member: int
    count: int = 1
    children: tuple["Node", ...] = ()
    is_connected: bool = True


def meets_jaccard_threshold(
    threshold_pct: int, overlap: Any, left_size: Any, right_size: Any
) -> Any:
    """Return whether the set sizes and overlap meet the threshold. Accepts numbers or columns."""
    return overlap * (100 + threshold_pct) >= threshold_pct * (left_size + right_size)


class SignatureJoin:
    """Finds enough edges to connect all similar sets, given as flat ``tokens`` with ``sizes``.

    Sets with equal labels start in the same connected component. Pairs already in one component
    are skipped, so a large cluster of near duplicates takes linear time. With ``every_link``, edges
    do not merge components, so all similar pairs across labels are listed.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        labels: Sequence[Hashable],
        threshold_pct: int,
        every_link: bool = False,
    ):
        label_roots: dict[Hashable, int] = {}
        self._parents = [
            label_roots.setdefault(label, member) for member, label in enumerate(labels)
        ]
        self._leaves = list(_leaves(sizes, tokens))
        self._percent = threshold_pct
        self._every_link = every_link

    def tree(self, members: Sequence[int]) -> Node:
        """Build a balanced tree over the given sets, grouped by label and then by similar size."""
        label_sizes = np.bincount(self._parents)

        def sort_key(leaf: Node) -> tuple[int, int, int]:
            label = self._parents[leaf.member]
            return (
                label if label_sizes[label] > 1 else -1,
                leaf.most_shared,
                leaf.least_size,
            )

        return self._combined(
            sorted((self._leaves[member] for member in members), key=sort_key)
        )

    def links(self, left: Node, right: Node) -> Iterator[tuple[int, int]]:
        """Yield new edges between two nodes' sets. Pass the same node twice for a self-join."""
        if self._are_connected(left, right):
            return
        if left is right:
            first, second = left.children
            for pair in ((first, first), (second, second), (first, second)):
                yield from self.links(*pair)
        elif self._may_link(left, right):
            smaller, larger = (
                (left, right) if left.count < right.count else (right, left)
            )
            for child in reversed(larger.children):
                yield from self.links(smaller, child)
            if not larger.children:
                if not self._every_link:
                    self._parents[self._root(left.member)] = self._root(right.member)
                yield left.member, right.member

    def similarity(self, left: int, right: int) -> float:
        """Return the Jaccard similarity of two different sets."""
        left_leaf = self._leaves[left]
        right_leaf = self._leaves[right]
        overlap = (left_leaf.bitmap & right_leaf.bitmap).bit_count()
        return overlap / (left_leaf.least_size + right_leaf.least_size - overlap)

    def _combined(self, leaves: list[Node]) -> Node:
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        left = self._combined(leaves[:middle])
        right = self._combined(leaves[middle:])
        return Node(
            left.bitmap | right.bitmap,
            min(left.least_size, right.least_size),
            max(left.most_shared, right.most_shared),
            left.member,
            len(leaves),
            (left, right),
            self._are_connected(left, right),
        )

    def _may_link(self, left: Node, right: Node) -> bool:
        sizes = left.least_size, right.least_size
        if not meets_jaccard_threshold(
            self._percent, min(left.most_shared, right.most_shared), *sizes
        ):
            return False
        return meets_jaccard_threshold(
            self._percent, (left.bitmap & right.bitmap).bit_count(), *sizes
        )

    def _are_connected(self, left: Node, right: Node) -> bool:
        for node in (left, right):
            if not node.is_connected:
                node.is_connected = self._known_connected(*node.children)
        return self._known_connected(left, right)

    def _known_connected(self, left: Node, right: Node) -> bool:
        both_connected = left.is_connected and right.is_connected
        return both_connected and self._root(left.member) == self._root(right.member)

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member


def _leaves(sizes: np.ndarray, tokens: np.ndarray) -> Iterator[Node]:
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    num_bits = np.count_nonzero(token_counts > 1)
    # Tokens that occur in only one set map to a trailing sentinel bit, which is then dropped.
    bit_indices = np.where(token_counts > 1, np.cumsum(token_counts > 1) - 1, num_bits)[
        token_indices
    ]
    for member, member_bits in enumerate(np.split(bit_indices, np.cumsum(sizes)[:-1])):
        flags = np.zeros(num_bits + 1, bool)
        flags[member_bits] = True
        bitmap = int.from_bytes(np.packbits(flags[:-1]).tobytes())
        yield Node(bitmap, len(member_bits), bitmap.bit_count(), member)
