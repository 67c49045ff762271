"""Suffix arrays with common-prefix lengths by external induced sorting.

A suffix is *falling* if it is greater than the next one, else *rising*; a rising suffix after a
falling one is a *valley*. From the sorted valleys, one sweep upwards places all falling suffixes
and one sweep downwards all rising ones, because suffixes with the same first symbol stand in the
order of their successors. The valleys are sorted by naming the stretches between them and recursing
on the names. Sweeps pass suffix tuples through a priority queue instead of filling buckets, so the
alphabet may be any integers and the text far larger than memory (Bingmann, Fischer and Osipov,
"Inducing suffix and LCP arrays in external memory", 2013). Large texts are read by memory mapping.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tillhouse.llm.arrays import expand_group_indices
from tillhouse.llm.substrings.spill import MemoryLimits, PriorityQueue

# A suffix tuple: its first symbol, its position, how many suffixes before it are still to be
# induced, the rank of the seed that it was induced from, its distance from that seed, and the
# common prefix of that seed and the one ranked before.
_SYMBOL, _POSITION, _PENDING, _SEED, _DISTANCE, _COMMON = range(6)


def suffix_array(text: np.ndarray, limit: int, memory: MemoryLimits) -> np.ndarray:
    """The suffixes of signed integers in order, as rows of position and common-prefix length.

    The prefix is the one shared with the row before, counted up to ``limit`` symbols.
    """
    if not len(text):
        return np.empty((0, 2), np.int64)
    return _RecursionLevel(text, limit, memory).sort()


class _RecursionLevel:
    """One level of the recursion. Sorted suffixes are passed around as in :func:`suffix_array`."""

    def __init__(self, text: np.ndarray, limit: int, memory: MemoryLimits):
        self.text = text
        self.limit = limit
        self.memory = memory
        self.slopes = _compute_monotonic_run_lengths(text, memory)

    def sort(self) -> np.ndarray:
        parts = self.memory.slices(len(self.text))
        valleys = self.memory.gather(
            np.flatnonzero(self.slopes[p] > 0) + p.start for p in parts
        )
        return self._induce(self._sort_valleys(valleys), with_prefixes=True)

    def _sort_valleys(self, valleys: np.ndarray) -> np.ndarray:
        memory = self.memory
        if not len(valleys):
            return np.empty((0, 2), np.int64)
        names = self._name_stretches(valleys)
        if names.max() + 1 < len(names):
            reduced = suffix_array(names, self.limit, memory)
        else:
            numbers = (
                np.arange(part.start, part.stop) for part in memory.slices(len(names))
            )
            reduced = _sort_by_first_symbol(names, numbers, memory)

        def expand(part: slice) -> np.ndarray:
            """Turn prefixes counted in names into prefixes counted in symbols."""
            valley, equal_names = reduced[part].T
            before = reduced[np.arange(part.start, part.stop) - 1, 0]
            mine = valleys[valley + equal_names]
            theirs = valleys[before + equal_names]
            skipped = np.minimum(mine - valleys[valley], self.limit)
            common = skipped + self._matching(mine, theirs, self.limit - skipped)
            return np.column_stack([valleys[valley], common])

        ordered = memory.gather(map(expand, memory.slices(len(reduced))), 2)
        ordered[0, 1] = 0
        return ordered

    def _name_stretches(self, valleys: np.ndarray) -> np.ndarray:
        """For each valley, the rank of the stretch up to the next among all distinct stretches."""
        seeds = _sort_by_first_symbol(
            self.text, self.memory.blocks(valleys), self.memory
        )
        names = self.memory.full(len(valleys), 0)
        name, last_position, last_length = -1, 0, 0
        for block in self.memory.blocks(self._induce(seeds, with_prefixes=False)):
            position = block[self.slopes[block[:, 0]] > 0, 0]
            if not len(position):
                continue
            valley = np.searchsorted(valleys, position)
            following = valleys.take(valley + 1, mode="clip")
            length = (
                np.where(following > position, following, len(self.text)) - position + 1
            )
            comparable = np.where(
                length == _shift_right(length, last_length), length, 0
            )
            equal = self._matching(
                position, _shift_right(position, last_position), comparable
            )
            names[valley] = name + np.cumsum(equal < length)
            name = names[valley[-1]]
            last_position = position[-1]
            last_length = length[-1]
        return names

    def _induce(self, valleys: np.ndarray, with_prefixes: bool) -> np.ndarray:
        """All suffixes in the order that follows from the given order of the valleys."""
        upwards = self._sweep(valleys, 1, with_prefixes)
        falling = _filter_suffixes(upwards, lambda position: self.slopes[position] <= 0)
        downwards = self._sweep(
            _reverse_suffixes(falling, self.memory), -1, with_prefixes
        )
        return _reverse_suffixes(downwards, self.memory)

    def _sweep(
        self, seeds: np.ndarray, sign: int, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """The seeds merged with the suffixes on the slopes before them; descending if ``sign`` < 0.

        Each block takes the least tuples from the queue together with those of their predecessors
        that sort before the last of them, and pushes the next predecessor of each.
        """
        queue = self._seeded_queue(seeds, sign)
        minima = _RangeMinima(seeds[:, 1], self.memory) if with_prefixes else None
        last = None
        while queue:
            popped = queue.pop(_PENDING)
            origin, steps = expand_group_indices(popped[:, _PENDING] + 1)
            symbols = self._symbols(popped[origin, _POSITION] - steps, sign)
            bound = popped[-1, _SYMBOL]
            ends_in_seed = popped[-1, _DISTANCE] == 0
            due = (steps == 0) | (symbols <= bound if ends_in_seed else symbols < bound)
            is_seed = (steps == 0) & (popped[origin, _DISTANCE] == 0)
            placed = np.flatnonzero(due)
            placed = placed[
                _induce_order(symbols[placed], steps[placed], is_seed[placed])
            ]
            waiting = placed[~np.append(due, True)[placed + 1]] + 1
            block, later = (
                _step_to_predecessors(
                    popped.take(origin[chosen], axis=0), steps[chosen], symbols[chosen]
                )
                for chosen in (placed, waiting)
            )
            queue.push(later)
            common = np.zeros(len(block), np.int64)
            if minima:
                common = self._common_prefixes(block, last, minima)
            last = block[-1]
            yield np.column_stack([block[:, _POSITION], common])

    def _seeded_queue(self, seeds: np.ndarray, sign: int) -> PriorityQueue:
        def tuples(part: slice) -> np.ndarray:
            position, common = seeds[part].T
            pending = np.maximum(sign * self.slopes[position], 0)
            rank = np.arange(part.start, part.stop)
            distance = np.zeros_like(position)
            symbol = self._symbols(position, sign)
            return np.column_stack([symbol, position, pending, rank, distance, common])

        waiting = self.memory.gather(map(tuples, self.memory.slices(len(seeds))), 6)
        queue = PriorityQueue(self.memory, 6, waiting)
        if sign > 0:
            # The empty suffix is the least valley of all, and induces the last symbol.
            end = len(self.text)
            queue.push(
                np.array([[self.text[-1], end - 1, self.slopes[end] - 1, -1, 1, 0]])
            )
        return queue

    def _common_prefixes(
        self, block: np.ndarray, last: np.ndarray | None, minima: "_RangeMinima"
    ) -> np.ndarray:
        """Neighbours that agree up to their seeds share what the seeds share, and that distance."""
        before = _shift_right(block, block[0] if last is None else last)
        distance = block[:, _DISTANCE]
        in_step = (distance == before[:, _DISTANCE]) & (distance < self.limit)
        reach = np.where(in_step, distance, self.limit)
        common = self._matching(block[:, _POSITION], before[:, _POSITION], reach)
        inherits = np.flatnonzero(in_step & (common == distance))
        common[inherits] += minima.lower(
            block[inherits, _COMMON],
            before[inherits, _SEED] + 1,
            block[inherits, _SEED],
        )
        if last is None:
            common[0] = 0
        return np.minimum(common, self.limit)

    def _matching(
        self, first: np.ndarray, second: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """How many symbols agree from each pair of positions on, up to its ``reach``."""
        reach = np.minimum(reach, len(self.text) - np.maximum(first, second))
        count = np.zeros(len(first), np.int64)
        active, step = np.flatnonzero(reach > 0), 0
        while len(active):
            active = active[
                self.text[first[active] + step] == self.text[second[active] + step]
            ]
            step += 1
            count[active] = step
            active = active[reach[active] > step]
        return count

    def _symbols(self, positions: np.ndarray, sign: int) -> np.ndarray:
        symbols = self.text[positions].astype(np.int64, copy=False)
        return symbols if sign > 0 else ~symbols


class _RangeMinima:
    """Minima of ranges of a fixed array, from a tree of pairwise minima."""

    def __init__(self, values: np.ndarray, memory: MemoryLimits):
        self._levels = [values]
        while len(values) > 1:
            even, odd = values[0::2], values[1::2]
            values = memory.gather(
                np.minimum(even[p], odd[p]) for p in memory.slices(len(odd))
            )
            self._levels.append(values)

    def lower(
        self, least: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Lower each of ``least`` to the minimum of its range, which may be empty."""
        query = np.arange(len(least))
        for values in self._levels:
            unfinished = (start < stop) & (least[query] > 0)
            query = query[unfinished]
            start = start[unfinished]
            stop = stop[unfinished]
            if not len(query):
                break
            least[query] = np.minimum(
                least[query], np.minimum(values[start], values[stop - 1])
            )
            start, stop = (start + 1) >> 1, stop >> 1
        return least


def _compute_monotonic_run_lengths(
    text: np.ndarray, memory: MemoryLimits
) -> np.ndarray:
    """At each turn, the length of the slope before it: positive at valleys, negative at peaks.

    Elsewhere it is 0. The array has one more entry than the text, for the empty suffix.
    """
    slopes = memory.full(len(text) + 1, 1)
    slopes[len(text) - 1] = -1
    for part in reversed(memory.slices(len(text) - 1)):
        here = text[part]
        following = text[part.start + 1 : part.stop + 1]
        trend = np.append(
            (here < following).astype(int) - (here > following), slopes[part.stop]
        )
        decided = np.flatnonzero(trend)
        slopes[part] = np.repeat(trend[decided], np.diff(decided, prepend=-1))[:-1]
    last_trend, last_turn = slopes[0], 0
    for part in memory.slices(len(slopes)):
        trend = slopes[part].copy()
        turns = np.flatnonzero(trend != _shift_right(trend, last_trend))
        positions = np.append(last_turn, turns + part.start)
        slopes[part] = 0
        slopes[positions[1:]] = trend[turns] * np.diff(positions)
        last_trend, last_turn = trend[-1], positions[-1]
    return slopes


def _induce_order(
    symbols: np.ndarray, steps: np.ndarray, is_seed: np.ndarray
) -> np.ndarray:
    """Order a block's suffixes by first symbol and then by the rank of their successors.

    A suffix with ``steps`` above 0 has its successor in the entry before it. Under one symbol such
    suffixes follow those that came from the queue, whose successors were ranked in earlier blocks,
    and precede the seeds. Ties among them are settled by looking ever further along the successors.
    """
    order = np.lexsort(((steps > 0) + 2 * is_seed.astype(np.int8), symbols))
    ordered = symbols[order]
    induced = steps[order] > 0
    tied = np.append(False, (ordered[1:] == ordered[:-1]) & induced[1:] & induced[:-1])
    rank = np.empty_like(order)
    slots = np.arange(len(order))
    reach = 1
    while True:
        rank[order[slots]] = np.maximum.accumulate(np.where(tied, 0, slots))
        slots = slots[tied | np.append(tied[1:], False)]
        if not len(slots):
            return order
        entries = order[slots]
        keys = (
            rank[entries] * len(order)
            + rank[entries - np.minimum(reach, steps[entries])]
        )
        by_key = np.argsort(keys)
        order[slots] = entries[by_key]
        tied = np.diff(keys[by_key], prepend=-1) == 0
        reach *= 2


def _step_to_predecessors(
    tuples: np.ndarray, steps: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    tuples[:, _SYMBOL] = symbols
    tuples[:, _POSITION] -= steps
    tuples[:, _PENDING] -= steps
    tuples[:, _DISTANCE] += steps
    return tuples


def _sort_by_first_symbol(
    text: np.ndarray, blocks: Iterable[np.ndarray], memory: MemoryLimits
) -> np.ndarray:
    """Blocks of positions in order of their symbols, with no common prefixes."""
    queue = PriorityQueue(memory, 2)
    for positions in blocks:
        queue.push(np.column_stack([text[positions], positions]))
    ordered = (rows[:, 1] for rows in queue.drain())
    return memory.gather(
        (np.column_stack([block, np.zeros_like(block)]) for block in ordered), 2
    )


def _filter_suffixes(
    blocks: Iterable[np.ndarray], wanted: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Keep the wanted suffixes. New neighbours share the least of the prefixes between them."""
    unbounded = carried = np.iinfo(np.int64).max
    for block in blocks:
        kept = np.flatnonzero(wanted(block[:, 0]))
        common = np.minimum.reduceat(
            np.append(block[:, 1], unbounded), np.append(0, kept + 1)
        )
        common[0] = min(common[0], carried)
        carried = common[-1]
        yield np.column_stack([block[kept, 0], common[:-1]])


def _reverse_suffixes(blocks: Iterable[np.ndarray], memory: MemoryLimits) -> np.ndarray:
    """Suffixes in the opposite order, each again with the prefix shared with the one before."""
    rows = memory.gather(blocks, 2)
    for part in memory.slices(len(rows) - 1):
        rows[part, 1] = rows[part.start + 1 : part.stop + 1, 1]
    rows[-1, 1] = 0
    return rows[::-1]


def _shift_right(values: np.ndarray, first: np.ndarray | int) -> np.ndarray:
    """Each entry's predecessor, given that of the first."""
    return np.concatenate([[first], values[:-1]])
