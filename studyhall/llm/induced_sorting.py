"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

The algorithm follows SA-IS (Nong, Zhang and Chan, 2009) and its external-memory variant eSAIS (Bingmann, Fischer and
Osipov, 2013). A suffix is *L-type* if it is larger than the next suffix in the text and *S-type* otherwise. A leftmost
S-type (*LMS*) suffix directly follows an L-type one. Once the LMS suffixes are sorted, an ascending pass over the
symbols induces the order of the L-type suffixes, and a descending pass that of the S-type ones. The LMS suffixes
themselves are sorted by naming each LMS substring with its rank and recursively sorting the resulting reduced text.

Each pass holds suffixes in a disk-backed priority queue keyed by first symbol. A queue *tuple* stores the position,
the LCP with the previous suffix, whether the first two symbols are equal, and the preceding symbols, so it can induce
its left neighbour without reading the text from disk. Between passes, disk arrays are permuted by sorting and scanning.

Two cases still need random access: reading more text when a substring is longer than a tuple's cached symbols, and a
table with one entry per alphabet symbol, which also spills to disk if a recursion level has many distinct names.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from studyhall.llm.arrays import changes, ranges, stable_argsort
from studyhall.llm.disk_arrays import Array
from studyhall.llm.excerpts import Excerpts, common_prefix_lengths
from studyhall.llm.spilling import SpillQueue, Workspace

MAX_SYMBOLS = 2**31 - 1

_DOUBLED = 1 << 31
_MIN_STEP = 512
_SHORT_RUN = 4
_NEVER = -2

# The suffix array and the LCP array (each suffix's common prefix length with its predecessor).
type Suffixes = tuple[Array, Array]


class _Step(NamedTuple):
    """A batch of dequeued suffixes. ``following`` is the priority of the left neighbour that each could induce."""

    priorities: np.ndarray
    positions: np.ndarray
    prefixes: np.ndarray
    is_doubled: np.ndarray
    preceding: np.ndarray
    following: np.ndarray

    def take(self, indices: np.ndarray) -> "_Step":
        return _Step(*(column.take(indices, axis=0) for column in self))


def sort_suffixes(text: Array, alphabet_size: int, workspace: Workspace) -> Suffixes:
    """Return the suffix and LCP arrays. Symbols must be below ``alphabet_size`` and end with a unique 0 sentinel."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError("positions have 31 bits; cut the text into more shards")
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    excerpts = Excerpts(text, alphabet_size)
    lms = _find_lms_positions(text, workspace)
    seeds = _sorted_seeds(
        excerpts, lms, _sort_lms_suffixes(excerpts, lms, workspace), workspace
    )

    suffix_array = workspace.zeros(len(text), np.int32)
    lcps = workspace.zeros(len(text), np.int32)
    end = len(text)
    for step in _induced_sort(excerpts, seeds, workspace, with_prefixes=True):
        start = end - len(step.positions)
        suffix_array[start:end] = step.positions[::-1]
        lcps[start + 1 : end + 1] = step.prefixes[::-1][: len(text) - start - 1]
        end = start
    suffix_array[:1] = len(text) - 1
    return suffix_array, lcps


def _find_lms_positions(text: Array, workspace: Workspace) -> Array:
    buffer = workspace.zeros(len(text) // 2 + 1, np.int32)
    count = 0
    pending_descent = np.empty(0, np.int64)
    for block in workspace.blocks(1, len(text)):
        symbols = text[block.start - 1 : block.stop]
        boundaries = np.flatnonzero(symbols[1:] != symbols[:-1])
        run_starts = np.concatenate([pending_descent, block.start + boundaries])
        descends = np.concatenate(
            [
                np.ones(len(pending_descent), bool),
                symbols[boundaries + 1] < symbols[boundaries],
            ]
        )
        block_lms = run_starts[:-1][descends[:-1] & ~descends[1:]]
        pending_descent = run_starts[-1:][descends[-1:]]
        buffer[count : count + len(block_lms)] = block_lms
        count += len(block_lms)
    lms = workspace.zeros(count + 1, np.int32)
    for block in workspace.blocks(0, count):
        lms[block] = buffer[block]
    lms[count:] = len(text) - 1
    return lms


def _sort_lms_suffixes(
    excerpts: Excerpts, lms: Array, workspace: Workspace
) -> Suffixes:
    """Return indices into ``lms`` in suffix order, and their LCPs measured in whole LMS substrings."""
    ranks = workspace.scatter(
        workspace.zeros(len(lms), np.int32),
        _rank_lms_substrings(excerpts, lms, workspace),
    )
    num_distinct = (
        max(int(ranks[block].max()) for block in workspace.blocks(0, len(ranks))) + 1
    )
    if num_distinct < len(ranks):
        return sort_suffixes(ranks, num_distinct, workspace)
    inverse = (
        (ranks[block], np.arange(block.start, block.stop))
        for block in workspace.blocks(0, len(ranks))
    )
    return workspace.scatter(
        workspace.zeros(len(ranks), np.int32), inverse
    ), workspace.zeros(len(ranks), np.int32)


def _rank_lms_substrings(
    excerpts: Excerpts, lms: Array, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``lms`` with the dense rank of each LMS substring. The sentinel keeps rank 0."""
    # LMS positions are never adjacent, so position // 2 is a unique key.
    lms_index = workspace.zeros(len(excerpts.text) // 2 + 1, np.int32)
    for block in workspace.blocks(0, len(lms)):
        lms_index.put(lms[block] >> 1, np.arange(block.start, block.stop))

    def build_rows(starts: np.ndarray) -> np.ndarray:
        indices = lms_index.take(starts >> 1)
        return np.column_stack(
            [
                indices,
                lms.take(indices + 1, mode="clip") - starts + 1,
                excerpts.onward(starts),
            ]
        )

    order = _sort_lms_substrings(excerpts, lms, workspace)
    last_row = build_rows(lms[-1:])
    max_rank = 0
    for rows in workspace.gather(
        excerpts.text,
        (order[block] for block in workspace.blocks(1, len(order))),
        build_rows,
    ):
        previous = np.concatenate([last_row, rows[:-1]])
        lengths = rows[:, 1]
        limits = np.where(previous[:, 1] == lengths, lengths, 0)
        ranks = max_rank + np.cumsum(
            (limits == 0)
            | (excerpts.shared(previous[:, 2:], rows[:, 2:], limits) < lengths)
        )
        yield rows[:, 0], ranks
        last_row, max_rank = rows[-1:], ranks[-1]


def _sort_lms_substrings(excerpts: Excerpts, lms: Array, workspace: Workspace) -> Array:
    """Sort LMS positions by their LMS substrings, inducing from unsorted seeds."""
    seeds = (
        _build_seeds(excerpts, lms[block]) for block in workspace.blocks(0, len(lms))
    )
    order = workspace.zeros(len(lms), np.int32)
    end = len(lms)
    for step in _induced_sort(excerpts, seeds, workspace, with_prefixes=False):
        starts = step.positions[
            (step.priorities & 1 == 0)
            & (step.following >= 0)
            & (step.following < step.priorities)
        ]
        order[end - len(starts) : end] = starts[::-1]
        end -= len(starts)
    order[:1] = lms[-1:]
    return order


def _pack_tuples(
    positions: np.ndarray,
    lcps: np.ndarray | int,
    is_doubled: np.ndarray,
    preceding: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [
            positions.astype(np.int64, copy=False) << 32 | is_doubled * _DOUBLED | lcps,
            preceding,
        ]
    )


def _build_seeds(excerpts: Excerpts, positions: np.ndarray) -> np.ndarray:
    """Build seed rows: each suffix's first symbol, followed by its queue tuple with an LCP of 0."""
    first, second = excerpts.text.take(positions + np.arange(2)[:, None], mode="wrap")
    return np.column_stack(
        [first, _pack_tuples(positions, 0, first == second, excerpts.before(positions))]
    )


def _sorted_seeds(
    excerpts: Excerpts, lms: Array, reduced: Suffixes, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield sorted seeds, mapping the reduced text's suffix and LCP arrays back to the original text."""
    order, reduced_lcps = reduced

    def read_mismatch_excerpts(lag: int) -> Iterator[np.ndarray]:
        """Read the excerpt after the shared LMS substrings, in each suffix (``lag=0``) or its predecessor (1)."""
        blocks = workspace.blocks(1, len(order))
        index_blocks = (
            order[block.start - lag : block.stop - lag] + reduced_lcps[block]
            for block in blocks
        )
        return workspace.gather(
            excerpts.text,
            index_blocks,
            lambda indices: excerpts.onward(lms.take(indices)),
        )

    yield _build_seeds(excerpts, lms[-1:])
    sorted_blocks = (order[block] for block in workspace.blocks(1, len(order)))
    raw_seeds = workspace.gather(
        excerpts.text,
        sorted_blocks,
        lambda indices: _build_seeds(excerpts, lms.take(indices)),
    )
    for seeds, current, previous in zip(
        raw_seeds, read_mismatch_excerpts(0), read_mismatch_excerpts(1)
    ):
        seeds[:, 1] |= (
            current[:, 0] - (seeds[:, 1] >> 32) + excerpts.shared(current, previous)
        )
        yield seeds


def _induced_sort(
    excerpts: Excerpts,
    seeds: Iterable[np.ndarray],
    workspace: Workspace,
    with_prefixes: bool,
) -> Iterator[_Step]:
    """Induce all suffixes except the sentinel in descending order, given LMS seeds in ascending order."""
    l_suffixes, count = (
        workspace.zeros((len(excerpts.text), 2 + excerpts.width), np.int64),
        0,
    )
    for step in _InductionPass(excerpts, workspace, with_prefixes, upward=True).run(
        seeds
    ):
        priorities, *tuple_fields, _ = step.take(
            np.flatnonzero(step.priorities & 1 == 0)
        )
        rows = np.column_stack([priorities >> 1, _pack_tuples(*tuple_fields)])
        l_suffixes[count : count + len(rows)] = rows
        count += len(rows)

    def iter_reversed_seeds() -> Iterator[np.ndarray]:
        """Yield the L-type suffixes in descending order, shifting each LCP to refer to the next greater suffix."""
        for block in workspace.blocks(0, count, backwards=True):
            rows = l_suffixes[block.start : block.stop + 1][::-1].copy()
            rows[1:, 1] = rows[1:, 1] & -_DOUBLED | rows[:-1, 1] & _DOUBLED - 1
            yield rows[1:]

    return _InductionPass(excerpts, workspace, with_prefixes, upward=False).run(
        iter_reversed_seeds()
    )


class _InductionPass:
    """One induction pass: each dequeued suffix enqueues its left neighbour if that comes later in the pass order.

    Each symbol has an even priority for induced suffixes and the next odd one for seeds. A step dequeues, as one
    batch, all suffixes that cannot be preceded by anything the batch induces.
    """

    def __init__(
        self,
        excerpts: Excerpts,
        workspace: Workspace,
        with_prefixes: bool,
        upward: bool,
    ):
        self._excerpts = excerpts
        self._text = excerpts.text
        self._upward = upward
        self._block = workspace.block
        self._queue = SpillQueue(workspace)
        self._wanted = _MIN_STEP
        self._history = (
            _LcpTracker(excerpts.text, excerpts.alphabet, workspace)
            if with_prefixes
            else None
        )

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[_Step]:
        """Yield the seeds and all induced suffixes in pass order."""
        for rows in seeds:
            self._queue.push(self._priority(rows[:, 0]) + 1, rows[:, 1:])
        while len(self._queue):
            step, lcps = self._step(), 0
            parents = np.flatnonzero(step.following >= step.priorities)
            child_priorities = step.following.take(parents)
            children = step.positions.take(parents) - 1
            if self._history:
                self._history.mend_seams(step)
                lcps = self._history.extend(
                    step.prefixes, parents, child_priorities >> 1
                )
            preceding = self._excerpts.move_left(
                step.preceding.take(parents, axis=0), children
            )
            is_doubled = child_priorities == step.priorities.take(parents)
            self._queue.push(
                child_priorities, _pack_tuples(children, lcps, is_doubled, preceding)
            )
            yield step

    def _priority(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols if self._upward else self._excerpts.alphabet - 1 - symbols) << 1

    def _priority_before(
        self, positions: np.ndarray, preceding: np.ndarray
    ) -> np.ndarray:
        priorities = self._priority(self._excerpts.nearest(preceding, positions))
        priorities[positions == 0] = _NEVER
        return priorities

    def _step(self) -> _Step:
        priorities, tuples = self._queue.peek(self._wanted)
        positions = tuples[:, 0] >> 32
        preceding = tuples[:, 1:]
        child_priorities = self._priority_before(positions, preceding)
        cutoff = priorities[-1] + (len(priorities) == len(self._queue))
        cutoff = np.where(child_priorities > priorities, child_priorities, cutoff).min(
            initial=cutoff
        )

        # Once a symbol's bucket is complete, expand its runs in full rather than taking one step per suffix.
        run_heads = np.flatnonzero(
            (child_priorities == priorities) & (priorities < cutoff)
        )
        if len(run_heads):
            lengths, end_excerpts = self._follow_runs(
                priorities[run_heads], positions[run_heads], preceding[run_heads]
            )
            exits = self._priority_before(positions[run_heads] - lengths, end_excerpts)
            overflow = priorities[run_heads[lengths.cumsum() > self._block]]
            cutoff = min(
                exits[exits > priorities[run_heads]].min(initial=cutoff),
                overflow.min(initial=cutoff),
            )
            run_heads = run_heads[priorities[run_heads] < cutoff]

        count = int(priorities.searchsorted(cutoff, side="right"))
        self._queue.pop(count)
        self._wanted = max(_MIN_STEP, self._wanted // 2 + count)
        lcps = tuples[:count, 0] & _DOUBLED - 1
        is_doubled = tuples[:count, 0] & _DOUBLED > 0
        step = _Step(
            priorities[:count],
            positions[:count],
            lcps,
            is_doubled,
            preceding[:count],
            child_priorities[:count],
        )
        return (
            self._with_runs(step, run_heads, lengths[: len(run_heads)], end_excerpts)
            if len(run_heads)
            else step
        )

    def _follow_runs(
        self, priorities: np.ndarray, positions: np.ndarray, preceding: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run length of each suffix's first symbol to its left (at least 1) and the excerpt before it."""
        ends = positions.copy()
        active = np.arange(len(positions))
        for _ in range(_SHORT_RUN):
            ends[active] -= 1
            preceding[active] = shifted = self._excerpts.move_left(
                preceding[active], ends[active]
            )
            active = active[
                self._priority_before(ends[active], shifted) == priorities[active]
            ]
            if not len(active):
                return positions - ends, preceding
        ends[active] -= common_prefix_lengths(
            self._text, ends[active], ends[active] - 1, direction=-1
        )
        preceding[active] = self._excerpts.before(ends[active])
        return positions - ends, preceding

    def _with_runs(
        self,
        step: _Step,
        run_heads: np.ndarray,
        lengths: np.ndarray,
        end_excerpts: np.ndarray,
    ) -> _Step:
        """Add the suffixes in the runs to the left of ``run_heads``, ordered by symbol, distance and run head."""
        priorities = step.priorities
        positions = step.positions
        runs = np.repeat(np.arange(len(run_heads)), lengths)
        distances = ranges(np.ones_like(lengths), lengths)
        order = np.lexsort((distances, priorities[run_heads[runs]]))
        runs, heads, distances = runs[order], run_heads[runs[order]], distances[order]
        run_positions = positions[heads] - distances
        lcps = np.zeros(len(heads), np.int64)
        if self._history:
            # Compare the first suffix at each distance with its predecessor; derive other LCPs from the run heads.
            is_first = changes(priorities[heads])
            prev = np.where(
                is_first,
                priorities.searchsorted(priorities[heads], side="right") - 1,
                np.roll(heads, 1),
            )
            is_first |= changes(distances)
            needs_scan, lcps[is_first] = is_first & step.is_doubled[prev], 1
            lcps[needs_scan] = common_prefix_lengths(
                self._text,
                positions[heads[needs_scan]] - 1,
                positions[prev[needs_scan]],
            )
            lcps[~is_first] = _range_minima(
                step.prefixes, prev[~is_first] + 1, heads[~is_first] + 1
            )
            lcps += distances - is_first
        # Only the end of a run induces further suffixes. Elsewhere only the nearest symbol matters, which the head has.
        preceding = np.where(
            (distances == lengths[runs])[:, None],
            end_excerpts[runs],
            step.preceding[heads],
        )
        child_priorities = self._priority_before(run_positions, preceding)
        step.following[run_heads] = child_priorities[
            child_priorities == priorities[heads]
        ] = _NEVER
        run_step = _Step(
            priorities[heads],
            run_positions,
            lcps,
            np.ones(len(heads), bool),
            preceding,
            child_priorities,
        )
        merged = _Step(*map(np.concatenate, zip(step, run_step)))
        return merged.take(merged.priorities.argsort(kind="stable"))


class _LcpTracker:
    """Tracks the LCPs of dequeued suffixes to compute those of induced suffixes.

    The LCP of two suffixes induced consecutively for the same symbol is 1 plus the LCP of their parents, which is the
    minimum LCP seen between the parents. Only minima of ranges ending at the latest suffix are kept.
    """

    def __init__(self, text: Array, alphabet_size: int, workspace: Workspace):
        self._text = text
        self._after_last_parent = workspace.zeros(alphabet_size, np.int32)
        self._times = np.empty(0, np.int64)
        self._minima = np.empty(0, np.int32)
        self._now = 0
        self._last_priority = -1
        self._last_position = 0

    def mend_seams(self, step: _Step) -> None:
        """Fix the LCP between a symbol's last induced suffix and first seed, which share only a run of that symbol."""
        prev_priorities = np.concatenate([[self._last_priority], step.priorities[:-1]])
        boundaries = np.flatnonzero(step.priorities ^ prev_priorities == 1)
        step.prefixes[boundaries] = 1
        boundaries = boundaries[step.is_doubled[boundaries]]
        if len(boundaries):
            prev_positions = np.where(
                boundaries > 0, step.positions[boundaries - 1], self._last_position
            )
            step.prefixes[boundaries] = common_prefix_lengths(
                self._text, step.positions[boundaries], prev_positions
            )
        self._last_priority, self._last_position = (
            step.priorities[-1],
            step.positions[-1],
        )

    def extend(
        self, lcps: np.ndarray, parents: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Record one step's LCPs and return those of the suffixes induced by ``parents``."""
        values = np.concatenate([self._minima, lcps], dtype=np.int32)
        times = np.concatenate(
            [self._times, np.arange(self._now, self._now + len(lcps))]
        )
        induced_lcps = np.zeros(len(parents), np.int64)
        if len(parents):
            order = stable_argsort(symbols)
            symbols = symbols.take(order)
            ends = parents.take(order) + (len(self._times) + 1)
            first_indices = np.flatnonzero(changes(symbols))
            distinct_symbols = symbols.take(first_indices)
            start_times = self._after_last_parent.take(distinct_symbols)
            last_indices = np.append(first_indices[1:], len(ends)) - 1
            self._after_last_parent.put(
                distinct_symbols, times.take(ends.take(last_indices) - 1) + 1
            )
            starts = np.concatenate([[0], ends[:-1]])
            starts[first_indices] = self._times.searchsorted(start_times)
            lengths = _range_minima(values, starts, ends) + 1
            lengths[first_indices[start_times == 0]] = 0
            induced_lcps[order] = lengths
        running_minima = np.minimum.accumulate(values[::-1])
        keep_mask = changes(running_minima)[::-1]
        self._times, self._minima = times[keep_mask], values[keep_mask]
        self._now += len(lcps)
        return induced_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(1 << level)],
            table[level, 1 << level :],
            out=table[level + 1, : -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
