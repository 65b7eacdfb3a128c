"""Scoring one batch of callers against one block of games, inside a task.

``meeplemill.operators.ranking`` decides which batches meet which blocks. Here the games are cut
down once for all callers with the same filters, every step works on a matrix of callers by games,
and only each caller's best games leave the task.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meeplemill.functions.batches import (
    group_offsets,
    list_parts,
    offsets_of,
    ranges,
    run_numbers,
    to_matrix,
    unit_rows,
    vector_parts,
)
from meeplemill.functions.cells import Cells, cluster
from meeplemill.functions.selection import contenders, rounded, winners

Blend = Mapping[str, float]
Figures = dict[str, np.ndarray]

SESSION_COLUMNS = ("players", "max_duration_minutes", "mode")

# The components that are min-max scaled over each caller's candidates.
SCALED_COMPONENTS = ("als_score", "popularity")

# Enough callers to make a matrix product efficient, and few enough to keep its result small.
_CALLERS_PER_PRODUCT = 32
# A position that more than this share of the games has is cheaper as a dense column than as a list.
_COMMON_SHARE = 1 / 24

# A search by factors starts with so many games, and reaches this many times further at each step.
_FIRST_DEPTH, _DEEPENING = 512, 3
# The lowest ids win ties, so they are always scored, with room for those that a caller excludes.
_LOWEST_IDS = 128
_SCORES_AT_ONCE = 1 << 18

# An approximate search scores this share of a caller's candidates, and so many more per result.
_PROBED_SHARE, _PROBED_PER_RESULT = 0.2, 40
_CALLERS_PER_SEARCH = 1024
# To find cells, all positions are folded onto this many. Scores use the positions themselves.
_FOLDED_WIDTH = 512


class Entries(NamedTuple):
    """The non-zero entries of some sparse vectors."""

    owners: np.ndarray
    positions: np.ndarray
    weights: np.ndarray

    def matrix(self, rows: int, columns: np.ndarray, width: int) -> np.ndarray:
        """The vectors as rows, with each entry added to its column; -1 leaves an entry out."""
        kept = columns >= 0
        cells = self.owners[kept] * width + columns[kept]
        totals = np.bincount(cells, self.weights[kept], rows * width)
        return totals.astype(np.float64, copy=False).reshape(rows, width)


class ContentIndex(NamedTuple):
    """Games' vectors: the common positions as a matrix, and the rest listed by position."""

    dense_column: np.ndarray
    dense: np.ndarray
    postings: Entries

    def among(self, is_open: np.ndarray) -> "ContentIndex":
        """The index of some of the games, numbered anew."""
        if is_open.all():
            return self
        kept = np.flatnonzero(is_open[self.postings.owners])
        games, positions, weights = (field[kept] for field in self.postings)
        postings = Entries((np.cumsum(is_open) - 1)[games], positions, weights)
        return ContentIndex(
            self.dense_column, self.dense.compress(is_open, axis=0), postings
        )

    def products(self, profiles: Entries, count: int) -> np.ndarray:
        """The dot products of ``count`` profiles with every game."""
        columns = self.dense_column.take(profiles.positions, mode="clip")
        products = profiles.matrix(count, columns, self.dense.shape[1]) @ self.dense.T
        starts = self.postings.positions.searchsorted(profiles.positions)
        sizes = (
            self.postings.positions.searchsorted(profiles.positions, "right") - starts
        )
        listed = ranges(starts, sizes)
        pairs = self.postings.owners[listed]
        terms = self.postings.weights[listed]
        pairs += np.repeat(profiles.owners * len(self.dense), sizes)
        terms *= np.repeat(profiles.weights, sizes)
        np.add.at(products.ravel(), pairs, terms)
        return products


class Shortlist(NamedTuple):
    """The contenders under one blend: their callers' rows, their places, and their figures."""

    callers: pa.RecordBatch
    blend: int
    rows: np.ndarray
    places: np.ndarray
    figures: Figures


class GameBlock:
    """Games in id order as arrays; a missing number or factor is NaN."""

    def __init__(self, games: pa.Table):
        games = games.sort_by("game_id")
        self.ids = np.asarray(games["game_id"])
        plain = (
            field.name for field in games.schema if not pa.types.is_nested(field.type)
        )
        self._columns = {name: np.asarray(games[name]) for name in plain}
        if "vector" in games.column_names:
            self.index_vectors(_entries(games["vector"]))
        if "factor" in games.column_names:
            width = list_parts(games["factor"])[0].max(initial=1)
            self._factors = to_matrix(games["factor"], width, np.nan)

    def index_vectors(self, entries: Entries) -> None:
        """Hold the common positions as a dense matrix, and list the games of each rare one."""
        # One more position, which no game has, stands for all later ones.
        counts = np.append(np.bincount(entries.positions), 0)
        is_common = counts > _COMMON_SHARE * len(self.ids)
        dense_column = np.where(is_common, np.cumsum(is_common) - 1, -1)
        columns = dense_column[entries.positions]
        dense = entries.matrix(len(self.ids), columns, np.count_nonzero(is_common))
        rare = np.flatnonzero(columns < 0)
        rare = rare[np.argsort(entries.positions[rare], kind="stable")]
        self._content = ContentIndex(
            dense_column, dense, Entries(*(own[rare] for own in entries))
        )

    def shortlists(
        self, callers: pa.RecordBatch, blends: Sequence[Blend]
    ) -> Iterator[Shortlist]:
        """A few games more than each caller's best, with their ``score`` and its components."""
        for few, places, excluded, figures in self.figures(callers, list(blends[0])):
            for name in figures.keys() & SCALED_COMPONENTS:
                ends = f"{name}_low", f"{name}_high"
                given = [
                    np.asarray(few[end]) for end in ends if end in few.column_names
                ]
                _scale_rows(figures[name], *(given or extremes(figures[name])))
            for number, blend in enumerate(blends):
                scores = _blended(figures, blend)
                scores[excluded] = -np.inf
                rows, columns = contenders(scores, np.asarray(few["top_k"]))
                matrices = {"score": scores} | figures
                chosen = {
                    name: matrix[rows, columns] for name, matrix in matrices.items()
                }
                yield Shortlist(few, number, rows, places[columns], chosen)

    def figures(
        self, callers: pa.RecordBatch, components: Sequence[str]
    ) -> Iterator[
        tuple[pa.RecordBatch, np.ndarray, tuple[np.ndarray, np.ndarray], Figures]
    ]:
        """A few callers, the games open to them, the pairs excluded, and each component unscaled.

        A component is a matrix of those callers by those games, with NaN for an excluded pair.
        """
        for alike, is_open in self.sessions(callers):
            places = np.flatnonzero(is_open)
            content = (
                self._content.among(is_open) if "content_score" in components else None
            )
            factors = (
                self._factors.take(places, axis=0)
                if "taste" in alike.column_names
                else None
            )
            for first in range(0, len(alike), _CALLERS_PER_PRODUCT):
                few = alike.slice(first, _CALLERS_PER_PRODUCT)
                figures = {}
                rows, games = self.excluded_pairs(few)
                excluded = rows[is_open[games]], places.searchsorted(
                    games[is_open[games]]
                )
                for name in components:
                    if name == "content_score":
                        figures[name] = content.products(_unit_profiles(few), len(few))
                    elif name == "popularity":
                        # Halving keeps the difference of two huge averages finite.
                        halves = self._columns["bayes_average"][places] / 2
                        figures[name] = np.tile(halves, (len(few), 1))
                    else:
                        figures[name] = (
                            to_matrix(few["taste"], factors.shape[1]) @ factors.T
                        )
                    figures[name][excluded] = np.nan
                yield few, places, excluded, figures

    def sessions(
        self, callers: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Each run of callers with the same filters, and whether each game passes those."""
        if SESSION_COLUMNS[0] not in callers.column_names:
            yield callers, np.ones(len(self.ids), bool)
            return
        games = self._columns
        for first, end in pairwise(group_offsets(callers, SESSION_COLUMNS)):
            players, minutes, mode = (
                callers[name][first].as_py() for name in SESSION_COLUMNS
            )
            passes = (games["min_players"] <= players) & (
                players <= games["max_players"]
            )
            passes &= games["playing_time"] <= minutes
            if mode != "any":
                passes &= games["is_cooperative"] == (mode == "cooperative")
            yield callers[first:end], passes

    def excluded_pairs(self, callers: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The caller's row and the game's place for every excluded game that the block has."""
        sizes, game_ids = list_parts(callers["excluded"])
        places = self.ids.searchsorted(game_ids)
        is_here = places < self.ids.searchsorted(game_ids, "right")
        return run_numbers(sizes)[is_here], places[is_here]


class FactorBlock(GameBlock):
    """A block that ranks by ``raw_score`` alone, and skips the games that cannot make a list.

    No score exceeds the product of its two factors' lengths. So games are taken longest first,
    until the rest cannot displace a caller's last winner, and the lists are exact. For that bound,
    directions that games hardly use are stretched in their factors and shrunk in the tastes, which
    changes no score. Callers who ask for the same, as users with equal ratings do, share a search.
    """

    def __init__(self, games: pa.Table):
        super().__init__(games)
        directions = unit_rows(np.nan_to_num(self._factors))
        spectrum, basis = np.linalg.eigh(directions.T @ directions)
        scale = np.sqrt(np.maximum(spectrum, 1e-6 * spectrum.max(initial=1)))
        self._taste_basis = basis * scale
        self._lengths = np.linalg.norm(self._factors @ (basis / scale), axis=1)
        is_lowest = np.arange(len(self.ids)) < _LOWEST_IDS
        self._order = np.lexsort((-self._lengths, ~is_lowest))

    def shortlists(
        self, callers: pa.RecordBatch, blends: Sequence[Blend]
    ) -> Iterator[Shortlist]:
        """``GameBlock.shortlists`` for the one blend of ``raw_score``."""
        for alike, is_open in self.sessions(callers):
            order = self._order[(is_open & ~np.isnan(self._lengths))[self._order]]
            firsts, twin_of = _twins(alike)
            found = zip(*self._winners(alike.take(firsts), order))
            rows, places, scores = map(np.concatenate, found)
            sizes = np.bincount(rows, minlength=len(firsts))
            own = np.argsort(rows)[ranges(offsets_of(sizes)[twin_of], sizes[twin_of])]
            figures = dict.fromkeys(("score", "raw_score"), scores[own])
            yield Shortlist(alike, 0, run_numbers(sizes[twin_of]), places[own], figures)

    def _winners(
        self, callers: pa.RecordBatch, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The winners' rows, places and scores, for the callers that each deeper search settles."""
        numbers = np.arange(len(callers))
        depth = _FIRST_DEPTH
        while len(callers):
            is_last = depth * _DEEPENING >= len(order)
            taken, rest = np.split(order, [len(order) if is_last else depth])
            tastes = to_matrix(callers["taste"], self._factors.shape[1])
            top_k = np.asarray(callers["top_k"])
            found = zip(*self._contenders(callers, tastes, taken))
            rows, places, scores = map(np.concatenate, found)
            best, ranks = winners(rows, places, scores, top_k)
            is_settled = np.full(len(callers), not len(rest))
            if len(rest):
                last = best[ranks == top_k[rows[best]]]
                lengths = np.linalg.norm(tastes[rows[last]] @ self._taste_basis, axis=1)
                reach = lengths * self._lengths[rest].max() * (1 + 1e-9)
                lead = rounded(scores[last]) - rounded(reach)
                is_settled[rows[last]] = (lead > 0) | (
                    (lead == 0) & (places[last] < rest.min())
                )
            best = best[is_settled[rows[best]]]
            yield numbers[rows[best]], places[best], scores[best]
            callers = callers.filter(~is_settled)
            numbers = numbers[~is_settled]
            depth *= _DEEPENING

    def _contenders(
        self, callers: pa.RecordBatch, tastes: np.ndarray, places: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The rows, places and scores of the contenders among some games, a few rows at a time."""
        factors = self._factors.take(places, axis=0).T
        top_k = np.asarray(callers["top_k"])
        column_of = np.full(len(self.ids), -1)
        column_of[places] = np.arange(len(places))
        owners, games = self.excluded_pairs(callers)
        is_taken = column_of[games] >= 0
        owners = owners[is_taken]
        excluded = column_of[games[is_taken]]
        step = max(_CALLERS_PER_PRODUCT, _SCORES_AT_ONCE // len(places))
        for first in range(0, len(callers), step):
            scores = tastes[first : first + step] @ factors
            own = slice(*owners.searchsorted([first, first + step]))
            scores[owners[own] - first, excluded[own]] = -np.inf
            rows, columns = contenders(scores, top_k[first : first + step])
            yield first + rows, places[columns], scores[rows, columns]


class CellBlock(GameBlock):
    """A block that ranks by content alone, and scores only the cells nearest to each profile.

    Scores are true cosines, and a caller is offered as many games as an exact search would give.
    """

    def index_vectors(self, entries: Entries) -> None:
        """Cluster the games, and keep each cell's entries by the positions that it uses."""
        if not (count := len(self.ids)):
            return
        self._width = min(_FOLDED_WIDTH, entries.positions.max(initial=0) + 1)
        folded = self._folded(entries, count).astype(np.float32)
        self._cells = Cells(folded, cluster(folded, math.isqrt(count)))
        sizes = np.bincount(entries.owners, minlength=count)
        starts, self._contents = offsets_of(sizes), []
        for members in self._cells.members:
            own = ranges(starts[members], sizes[members])
            used, rows = np.unique(entries.positions[own], return_inverse=True)
            by_position = Entries(
                rows, run_numbers(sizes[members]), entries.weights[own]
            )
            self._contents.append((used, by_position))

    def shortlists(
        self, callers: pa.RecordBatch, blends: Sequence[Blend]
    ) -> Iterator[Shortlist]:
        """``GameBlock.shortlists`` for the one blend of ``content_score``."""
        for first in range(
            0, len(callers) if len(self.ids) else 0, _CALLERS_PER_SEARCH
        ):
            yield self._search(callers.slice(first, _CALLERS_PER_SEARCH))

    def _search(self, few: pa.RecordBatch) -> Shortlist:
        cells, profiles = self._cells, _unit_profiles(few)
        runs, passing = zip(*self.sessions(few))
        session_of = run_numbers(list(map(len, runs)))
        is_open = np.array(passing)[:, cells.order]
        sizes = np.add.reduceat(is_open, cells.starts[:-1], axis=1)[session_of]
        top_k = np.asarray(few["top_k"])
        needed = top_k + list_parts(few["excluded"])[0]
        budgets = (
            _PROBED_SHARE * sizes.sum(axis=1) + _PROBED_PER_RESULT * top_k + needed
        )
        asked, columns = np.unique(profiles.positions, return_inverse=True)
        by_position = profiles.matrix(len(few), columns, len(asked))
        penalties = np.where(is_open, np.float32(0), -np.inf)

        def score(asking: np.ndarray, cell: int) -> np.ndarray:
            used, entries = self._contents[cell]
            games = entries.matrix(
                len(used), entries.positions, len(cells.members[cell])
            )
            _, of_callers, of_games = np.intersect1d(
                asked, used, True, return_indices=True
            )
            cosines = by_position[asking].take(of_callers, axis=1) @ games[of_games]
            closed = penalties[:, cells.starts[cell] : cells.starts[cell + 1]]
            return np.add(cosines, closed[session_of[asking]], out=cosines)

        is_probed = cells.probed(self._folded(profiles, len(few)), sizes, budgets)
        rows, places, cosines = cells.contenders(is_probed, needed, score)
        shape = len(few), len(self.ids)
        excluded = np.ravel_multi_index(self.excluded_pairs(few), shape)
        kept = ~np.isin(np.ravel_multi_index((rows, places), shape), excluded)
        figures = dict.fromkeys(("score", "content_score"), cosines[kept])
        return Shortlist(few, 0, rows[kept], places[kept], figures)

    def _folded(self, entries: Entries, count: int) -> np.ndarray:
        return entries.matrix(count, entries.positions % self._width, self._width)


def extremes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's least and greatest value that is not NaN; inf and -inf if it has none."""
    return np.fmin.reduce(values, 1, initial=np.inf), np.fmax.reduce(
        values, 1, initial=-np.inf
    )


def component_bounds(
    block: GameBlock, callers: pa.RecordBatch, key: str, components: Sequence[str]
) -> pa.RecordBatch:
    """Each caller's ``<component>_low`` and ``<component>_high`` within one block."""
    names = [key, *(f"{name}_{end}" for name in components for end in ("low", "high"))]
    return pa.concat_batches(
        pa.record_batch([few[key], *chain(*map(extremes, figures.values()))], names)
        for few, _, _, figures in block.figures(_by_session(callers), components)
    )


def best_games(
    block: GameBlock, callers: pa.RecordBatch, key: str, blends: Sequence[Blend]
) -> pa.RecordBatch:
    """Each caller's ``top_k`` games of one block under every blend, with their components."""
    lists = []
    for few, blend, rows, places, figures in block.shortlists(
        _by_session(callers), blends
    ):
        best, ranks = winners(rows, places, figures["score"], np.asarray(few["top_k"]))
        values = np.array([column[best] for column in figures.values()])
        # The cosine of equal vectors can come out a hair above 1.
        values[(values > 1) & (values < 1 + 1e-12)] = 1
        columns = {
            key: few[key].take(rows[best]),
            "blend": np.full(len(best), blend, np.int32),
            "rank": ranks,
            "game_id": block.ids[places[best]],
            "rounded_score": rounded(values[0]),
        }
        lists.append(pa.record_batch(columns | dict(zip(figures, values))))
    return pa.concat_batches(lists)


def _by_session(callers: pa.RecordBatch) -> pa.RecordBatch:
    order = [
        (name, "ascending") for name in SESSION_COLUMNS if name in callers.column_names
    ]
    return callers.sort_by(order) if order else callers


def _twins(callers: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct taste, exclusions and ``top_k``, and which each row has."""
    lists = (list_parts(callers[name]) for name in ("taste", "excluded"))
    contents = (
        map(bytes, np.split(values, np.cumsum(sizes)[:-1])) for sizes, values in lists
    )
    asked = zip(*contents, np.asarray(callers["top_k"]).tolist())
    first_of = {}
    firsts = [first_of.setdefault(own, row) for row, own in enumerate(asked)]
    return np.unique(firsts, return_inverse=True)


def _blended(figures: Figures, blend: Blend) -> np.ndarray:
    if list(blend.values()) == [1]:
        return figures[next(iter(blend))]
    total, *others = (weight * figures[name] for name, weight in blend.items())
    for other in others:
        total += other
    return total


def _scale_rows(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    """Scale each row's low..high to 0..1. NaN gives 0, and a range of a single value gives 0.5."""
    # A matrix product can give equal factors scores that differ in the last bit.
    is_constant = (high <= low) | np.isclose(low, high, rtol=1e-13, atol=0)
    values -= np.where(is_constant, 0, low)[:, None]
    values /= np.where(is_constant, np.inf, high - low)[:, None]
    values[is_constant] += 0.5
    np.fmax(values, 0, out=values)


def _entries(vectors: pa.Array) -> Entries:
    sizes, positions, weights = vector_parts(vectors)
    return Entries(run_numbers(sizes), positions, weights)


def _unit_profiles(callers: pa.RecordBatch) -> Entries:
    owners, positions, weights = _entries(callers["profile"])
    return Entries(
        owners, positions, weights / np.sqrt(np.bincount(owners, weights**2))[owners]
    )
