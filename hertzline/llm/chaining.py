"""Seed-chain-extend alignment of passages shared by two texts.

Texts are lists of word hashes. Only the regions around the seeds are available for the source;
the words between those regions are None.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

# A passage is extended past its outermost seeds by up to _EDITS_AT_ENDS edits at a time, provided
# it gains more than _WORDS_PER_EDIT words per edit.
_EDITS_AT_ENDS = 3
_WORDS_PER_EDIT = 4
_MAX_EXTENSION_WORDS = _EDITS_AT_ENDS * (_WORDS_PER_EDIT + 1) + 1

_STRIDE = 16
# Longer gaps use a wavefront search that stops at the edit limit.
_SHORT_GAP = 256


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting repeated passages.

    A passage has at least ``min_words`` words and differs from its source by at most
    ``1 - min_identity`` edits per word, with at most ``max_gap_edits`` between two seeds. Chains
    score 1 per matched word, minus ``gap_cost`` per word skipped in either text.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    gap_cost: float = 0.05
    max_gap_edits: int = 16

    def __post_init__(self):
        if not 2 <= self.seed_words <= self.min_words // 2 + 1:
            raise ValueError(
                "seeds must have from 2 words to half as many as a passage"
            )

    @property
    def end_words(self) -> int:
        """The number of matching words required at both ends of two spans to align them."""
        return min(_WORDS_PER_EDIT + 1, self.seed_words, self.min_words // 2)

    @property
    def max_drift(self) -> int:
        """The maximum number of words inserted into or deleted from a minimum-length passage."""
        return round((1 - self.min_identity) * self.min_words)


class Alignment(NamedTuple):
    """A word span in a text, the matching span in its source, and the edit count between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, item) entries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Insert a (score, item) entry at a zero-based index."""
        node = index + 1
        while node < len(self._nodes):
            if entry < self._nodes[node]:
                break
            self._nodes[node] = entry
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        """Return the maximum entry before ``index``, or ``(-inf, -1)`` if there is none."""
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def find_collinear_chains(
    matches: Iterable[Alignment], gap_cost: float
) -> Iterator[list[Alignment]]:
    """Partition matches into chains that advance in both texts, highest-scoring chain first.

    The gap cost separates into one term for each of the two matches, so a sweep over the text
    finds each match's best predecessor with an O(log n) prefix-maximum query over the source.
    """
    matches = sorted(matches)
    collinear = all(
        a.end <= b.start and a.source_end <= b.source_start
        for a, b in pairwise(matches)
    )
    scores, predecessors = (_score_collinear_chain if collinear else _score_chains)(
        matches, gap_cost
    )
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _score_chains(
    matches: list[Alignment], gap_cost: float
) -> tuple[list[float], list[int | None]]:
    """Return the best chain score and predecessor index for each of the sorted matches."""
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = PrefixMaxTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            _, end, _, source_end, _ = matches[index]
            adjusted_score = scores[index] + gap_cost * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best_before(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    return scores, predecessors


def _score_collinear_chain(
    matches: list[Alignment], gap_cost: float
) -> tuple[list[float], list[int | None]]:
    """Score already collinear matches, where the best predecessor is always the previous match."""
    scores = []
    predecessors = []
    adjusted_score = -math.inf
    for index, (start, end, source_start, source_end, _) in enumerate(matches):
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(end - start + max(gain, 0))
        predecessors.append(index - 1 if gain > 0 else None)
        adjusted_score = scores[index] + gap_cost * (end + source_end)
    return scores, predecessors


def _edit_distance(words: list[int], source: list[int | None]) -> int:
    """Compute edit distance, storing each DP column as bit vectors of +1 and -1 deltas (Myers)."""
    word_masks, mask = {}, (1 << len(words)) - 1
    for pos, word in enumerate(words):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    vp, vn = mask, 0
    for word in source:
        eq = word_masks.get(word, 0) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | ~(d0 | hp)) & mask
        vn = hp & d0 & mask
    return len(source) + vp.bit_count() - vn.bit_count()


class Aligner:
    """Finds the passages that one text repeats from one source."""

    def __init__(
        self, words: list[int], source: list[int | None], settings: PassageSettings
    ):
        self._words = words
        self._source = source
        self._settings = settings
        self._sizes = len(words), len(source)

    def passages(self, seeds: Iterable[tuple[int, int]]) -> Iterator[Alignment]:
        """Yield the passages around (position, source position) seeds. Passages may overlap."""
        runs = dict(self._matches(seeds))
        yield from (
            run
            for run in runs.values()
            if run.end - run.start >= self._settings.min_words
        )
        for chain in self._chains(runs):
            segments = [([chain[0]], [])]
            for earlier, later in pairwise(chain):
                if (edits := self.edits_between(earlier, later)) is None:
                    segments.append(([later], []))
                else:
                    segments[-1][0].append(later)
                    segments[-1][1].append(edits)
            yield from self._accepted(segments, runs)

    def edits_between(self, earlier: Alignment, later: Alignment) -> int | None:
        """Return the edit distance of the gap between two matches, or None if over the limit."""
        words = self._words
        source = self._source
        max_edits = self._settings.max_gap_edits
        start = earlier.end
        end = later.start
        source_start = earlier.source_end
        shift = later.source_start - end
        diagonal = shift - (source_start - start)
        if abs(diagonal) > max_edits:
            return None
        min_end = max(start, start - diagonal)
        while end > min_end and words[end - 1] == source[end - 1 + shift]:
            end -= 1
        gap_length = end - start
        if gap_length <= _SHORT_GAP:
            text_gap = words[start:end]
            source_gap = source[source_start : end + shift]
            n_shared = sum(map(set(source_gap).__contains__, text_gap))
            edits = max(gap_length, gap_length + diagonal) - n_shared
            if n_shared and edits <= max_edits:
                edits = _edit_distance(text_gap, source_gap)
            return edits if edits <= max_edits else None
        for edits, front in enumerate(
            islice(self._fronts(start, source_start, 1), max_edits + 1)
        ):
            if front.get(diagonal, -1) >= gap_length:
                return edits
        return None

    def _chains(self, runs: dict[Alignment, Alignment]) -> Iterator[list[Alignment]]:
        """Yield the chains that could extend beyond a single exact match."""
        if not runs:
            return
        _, _, source_starts, source_ends, _ = zip(*runs)
        if min(source_ends) <= max(source_starts):
            chains = find_collinear_chains(runs.keys(), self._settings.gap_cost)
        else:
            chains = ([match] for match in runs)
        for chain in chains:
            start, end, source_start, source_end, _ = runs[chain[0]]
            if (
                len(chain) > 1
                or self._may_resume(start - 1, source_start - 1, -1)
                or self._may_resume(end, source_end, 1)
            ):
                yield chain

    def _matches(
        self, seeds: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[Alignment, Alignment]]:
        """Yield the exact match starting at each seed and the maximal exact match containing it.

        A seed is skipped if it falls within a known match, or so far inside a passage that any
        words it could add are already covered.
        """
        seed_words = self._settings.seed_words
        min_words = self._settings.min_words
        end_by_diagonal = {}
        covered = range(0)
        end_words = self._settings.end_words
        for pos, source_pos in sorted(seeds):
            if pos in covered or pos < end_by_diagonal.get(source_pos - pos, 0):
                continue
            forward = self._equal_words(pos, source_pos, 1)
            back = self._equal_words(pos - 1, source_pos - 1, -1)
            start = pos - back
            end = pos + forward
            source_end = source_pos + forward
            end_by_diagonal[source_pos - pos] = end
            if pos >= covered.stop:
                covered = range(start + min_words - seed_words, end - min_words + 1)
            if forward >= end_words:
                match = Alignment(pos, end, source_pos, source_end)
                yield match, (
                    Alignment(start, end, source_pos - back, source_end)
                    if back
                    else match
                )

    def _accepted(
        self,
        segments: list[tuple[list[Alignment], list[int]]],
        runs: dict[Alignment, Alignment],
    ) -> Iterator[Alignment]:
        """Extend chain segments, splitting any with too many edits at its highest-cost gap."""
        while segments:
            matches, gap_edits = segments.pop()
            passage = self._extended(runs[matches[0]], matches[-1], sum(gap_edits))
            length = passage.end - passage.start
            if length < self._settings.min_words:
                continue
            if length - passage.edits >= self._settings.min_identity * length:
                yield passage
            elif gap_edits:
                split_index = gap_edits.index(max(gap_edits))
                segments.append((matches[: split_index + 1], gap_edits[:split_index]))
                segments.append(
                    (matches[split_index + 1 :], gap_edits[split_index + 1 :])
                )

    def _extended(self, first: Alignment, last: Alignment, edits: int) -> Alignment:
        left, source_left, left_edits = self._grow(
            first.start - 1, first.source_start - 1, step=-1
        )
        end, source_end, right_edits = self._grow(last.end, last.source_end, step=1)
        return Alignment(
            left + 1, end, source_left + 1, source_end, left_edits + edits + right_edits
        )

    def _grow(self, pos: int, source_pos: int, step: int) -> tuple[int, int, int]:
        """Extend from a mismatch and return the first unaligned positions and the edit count."""
        total_edits = 0
        while self._may_resume(pos, source_pos, step):
            best = (0,)
            for edits, front in zip(
                range(_EDITS_AT_ENDS + 1), self._fronts(pos, source_pos, step)
            ):
                cost = _WORDS_PER_EDIT * edits
                for diagonal, length in front.items():
                    if length > cost:
                        best = max(
                            best,
                            (
                                min(length, length + diagonal) - cost,
                                edits,
                                length,
                                diagonal,
                            ),
                        )
            if best[0] <= 0:
                break
            _, edits, length, diagonal = best
            pos = pos + step * length
            source_pos = source_pos + step * (length + diagonal)
            total_edits += edits
        return pos, source_pos, total_edits

    def _may_resume(self, pos: int, source_pos: int, step: int) -> bool:
        """Check for a shared trigram nearby. Without one, no extension can offset its edit cost."""
        if step < 0:
            pos = pos + 1 - _MAX_EXTENSION_WORDS
            source_pos = source_pos + 1 - _MAX_EXTENSION_WORDS
        words = self._words[pos if pos > 0 else 0 : pos + _MAX_EXTENSION_WORDS]
        source = self._source[
            source_pos if source_pos > 0 else 0 : source_pos + _MAX_EXTENSION_WORDS
        ]
        if sum(map(set(words).__contains__, source)) < 3:
            return False
        trigrams = set(zip(words, words[1:], words[2:]))
        return not trigrams.isdisjoint(zip(source, source[1:], source[2:]))

    def _fronts(self, pos: int, source_pos: int, step: int) -> Iterator[dict[int, int]]:
        """Yield the longest aligned length per diagonal for 0, 1, 2... edits (Ukkonen 1985)."""
        words, source, size, source_size = self._words, self._source, *self._sizes
        front = {0: self._equal_words(pos, source_pos, step)}
        while True:
            yield front
            diagonal = -(len(front) // 2) - 1
            prev_lengths = [*front.values(), -1, -1]
            front = {}
            lower = same = -1
            for upper in prev_lengths:
                length = (same if same > upper else upper) + 1
                length = lower if lower > length else length
                i = pos + step * length
                j = source_pos + step * (length + diagonal)
                if 0 <= i < size and 0 <= j < source_size and words[i] == source[j]:
                    length += self._equal_words(i, j, step)
                front[diagonal] = length
                diagonal, lower, same = diagonal + 1, same, upper

    def _equal_words(self, pos: int, source_pos: int, step: int) -> int:
        words = self._words
        source = self._source
        start = pos
        shift = source_pos - pos
        size, source_size = self._sizes
        low = -shift if shift < 0 else 0
        high = size if size + shift < source_size else source_size - shift
        if step > 0 and pos >= low:
            # Exact matches are often long, so compare whole slices first.
            while (end := pos + _STRIDE) <= high:
                if words[pos:end] != source[pos + shift : end + shift]:
                    break
                pos = end
        while low <= pos < high and words[pos] == source[pos + shift]:
            pos += step
        return abs(pos - start)
