"""Finding the nearest chunks for the questions of one tile, inside a task."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meeplemill.functions.batches import offsets_of, ranges, run_numbers, vector_parts
from meeplemill.functions.cells import Cells, cluster
from meeplemill.functions.selection import contenders, rounded, winners

# The question, the chunk and the cosine of each result; best first, and ties to the earlier chunk.
Results = tuple[np.ndarray, np.ndarray, np.ndarray]

# What ``list_results`` can tell of a result besides the columns of its chunk.
SCORE_FIELDS = "rank int, similarity double, rounded double"

# Each result may hold a copy of its chunk's text, so only so many questions are listed at a time.
_QUESTIONS_AT_ONCE = 128

# An approximate search scores this share of the chunks, and so many more per result.
_PROBED_SHARE, _PROBED_PER_RESULT = 0.2, 12


def exact_search(
    questions: np.ndarray, chunks: np.ndarray, counts: np.ndarray
) -> Results:
    """Compare every question with every chunk."""
    cosines = questions @ chunks.T
    rows, places = contenders(cosines, counts)
    return _best(rows, places, cosines[rows, places], counts)


def chunk_cells(chunks: np.ndarray) -> np.ndarray:
    """The cell of each chunk, for ``cell_search``."""
    return cluster(chunks, math.ceil(min(len(chunks) ** 0.5, len(chunks) / 8)))


def cell_search(
    questions: np.ndarray, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Results:
    """Compare each question with the chunks of its nearest cells, whatever else is asked."""
    cells = Cells(chunks, labels)

    def score(asking: np.ndarray, cell: int) -> np.ndarray:
        return questions[asking] @ chunks[cells.members[cell]].T

    budgets = _PROBED_SHARE * len(chunks) + _PROBED_PER_RESULT * counts
    is_probed = cells.probed(questions, np.diff(cells.starts), budgets)
    return _best(*cells.contenders(is_probed, counts, score), counts)


def group_vectors(rows: pa.Table, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The ``embedding`` of each group of rows as a dense matrix."""
    sizes, positions, weights = vector_parts(rows["embedding"])
    entries = offsets_of(sizes)
    owners = run_numbers(sizes)
    for start, end in pairwise(offsets):
        own = slice(entries[start], entries[end])
        vectors = np.zeros((end - start, positions[own].max(initial=0) + 1))
        vectors[owners[own] - start, positions[own]] = weights[own]
        yield vectors


def search_tiles(rows: pa.Table, tiles: np.ndarray) -> Results:
    """Search tiles that list their chunks first, through each chunk's ``cell`` if there is one."""
    wanted = np.asarray(rows["top_k_chunks"].fill_null(0))
    labels = (
        np.asarray(rows["cell"].fill_null(0)) if "cell" in rows.column_names else None
    )
    chunk_counts = np.add.reduceat(wanted == 0, tiles[:-1], dtype=np.int64)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start, chunks, vectors in zip(tiles, chunk_counts, group_vectors(rows, tiles)):
        if chunks in (0, len(vectors)):
            continue
        sides = (
            vectors[chunks:],
            vectors[:chunks],
            wanted[start + chunks : start + len(vectors)],
        )
        if labels is None:
            askers, found, cosines = exact_search(*sides)
        else:
            askers, found, cosines = cell_search(*sides, labels[start : start + chunks])
        results.append((start + chunks + askers, start + found, cosines))
    return tuple(map(np.concatenate, zip(*results)))


def list_results(
    rows: pa.Table, results: Results, keep: Sequence[str], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns of each question among the rows, and its results' ``fields`` listed."""
    askers, found, cosines = results
    questions = np.flatnonzero(rows["top_k_chunks"].is_valid())
    starts = np.searchsorted(askers, np.append(questions, len(rows)))
    ranks = ranges(1, np.diff(starts)).astype(np.int32)
    scores = {"rank": ranks, "similarity": cosines, "rounded": rounded(cosines)}
    given = {
        name: rows[name].combine_chunks()
        for name in (*keep, *fields)
        if name not in scores
    }

    for first in range(0, len(questions), _QUESTIONS_AT_ONCE):
        asking = questions[first : first + _QUESTIONS_AT_ONCE]
        offsets = starts[first : first + len(asking) + 1]
        own = slice(offsets[0], offsets[-1])
        values = [
            scores[name][own] if name in scores else given[name].take(found[own])
            for name in fields
        ]
        entries = pa.StructArray.from_arrays(values, fields)
        lists = pa.ListArray.from_arrays(offsets - offsets[0], entries)
        columns = {name: given[name].take(asking) for name in keep}
        yield pa.record_batch(columns | {"results": lists})


def _best(
    rows: np.ndarray, places: np.ndarray, cosines: np.ndarray, counts: np.ndarray
) -> Results:
    best, _ = winners(rows, places, cosines, counts)
    return rows[best], places[best], cosines[best]
