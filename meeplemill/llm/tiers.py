"""Plan sequence packing and training steps for a pool of documents, using only their lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025), with documents split to fill any
remaining space in a window.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple


class Piece(NamedTuple):
    """A contiguous span of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """One training sequence: the context size of its tier, and its pieces in order."""

    context: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """The number of token pairs evaluated when attention is restricted to each piece."""
        return sum(piece.length**2 for piece in self.pieces)


class Tiers:
    """Queues of pieces to pack, each piece in the smallest tier whose context size fits it."""

    def __init__(self, context_sizes: Sequence[int]):
        self._contexts = context_sizes
        self._waiting: list[list[Piece]] = [[] for _ in context_sizes]

    def route(self, piece: Piece) -> None:
        """Insert a piece into its tier's sorted queue."""
        insort(self._waiting[bisect_left(self._contexts, piece.length)], piece)

    def pack(self) -> Iterator[Window]:
        """Pack all queued pieces, longest tier first. Only the last window may be partly filled."""
        for context_size, queue in zip(
            reversed(self._contexts), reversed(self._waiting)
        ):
            while queue:
                pieces, capacity = [], context_size
                while capacity and (
                    piece := self._longest_within(capacity) or self._cut_off(capacity)
                ):
                    pieces.append(piece)
                    capacity -= piece.length
                yield Window(context_size, pieces)

    def _longest_within(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits, from the window's tier or else a shorter one."""
        for queue in reversed(self._waiting):
            if num_fitting := bisect_left(queue, (capacity + 1,)):
                return queue.pop(num_fitting - 1)
        return None

    def _cut_off(self, capacity: int) -> Piece | None:
        """Split ``capacity`` tokens off the end of the longest piece and requeue the remainder.

        The longest piece is chosen because it loses the smallest fraction of its tokens.
        """
        for queue in filter(None, reversed(self._waiting)):
            length, document, start = queue.pop()
            self.route(Piece(length - capacity, document, start))
            return Piece(capacity, document, start + length - capacity)
        return None


def pack_windows(lengths: Sequence[int], context_sizes: Sequence[int]) -> list[Window]:
    """Pack every token into exactly one window, returning the longest contexts first.

    ``context_sizes`` must be in ascending order.
    """
    tiers = Tiers(context_sizes)
    pieces = (
        Piece(min(context_sizes[-1], length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, context_sizes[-1])
    )
    for piece in sorted(pieces):
        tiers.route(piece)
    return list(tiers.pack())


def balanced_steps(
    windows: Sequence[Window], num_devices: int, tokens_per_device: int
) -> Iterator[list[tuple[int, Window]]]:
    """Group the windows from ``pack_windows`` into steps, each a list of (device, window).

    Windows in a step have the same context size and similar attention cost. They are assigned to
    devices in snake order, so that all devices finish at about the same time.
    """
    snake_order = [*range(num_devices), *reversed(range(num_devices))]
    for context_size, tier in groupby(windows, key=lambda window: window.context):
        by_cost = sorted(tier, key=lambda window: -window.attention_cost)
        windows_per_step = num_devices * (tokens_per_device // context_size)
        for start in range(0, len(by_cost), windows_per_step):
            step = enumerate(by_cost[start : start + windows_per_step])
            yield [(snake_order[i % (2 * num_devices)], window) for i, window in step]
