"""Compile multiple patterns into one minimal byte-level DFA and run it over batches of texts.

Each pattern is compiled to a position (Glushkov) automaton. Subset construction combines them into a single DFA, which
is minimised with Moore's algorithm. Each state records which patterns accept at the byte just read, so a scan costs one
table lookup per byte regardless of the number of patterns.

A match consists of a *head*, up to the first byte at which the pattern accepts, and a *tail*, from that byte for as
long as it keeps accepting. The search for a pattern's next match resumes after the tail, so its matches never overlap;
of two overlapping candidates, the one that accepts first wins. Different patterns match independently.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit the texts in a scan.
SEPARATOR = 0xFF

MAX_STATES = 100_000
MAX_PATTERNS = 32

_LANE_BYTES = 512
_DEAD = 0

_ATOM = r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\[^bBAZ0-9]|[^\\^$()|?*+{]"
_TOKEN = re.compile(rf"{_ATOM}|\((?:\?:)?|[)|?*+]|\{{\d+(?:,\d*)?\}}", re.DOTALL)
_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


class AutomatonTooLargeError(ValueError):
    """Raised when the patterns do not fit in a single automaton."""


class Match(NamedTuple):
    """A match's ``pattern`` index and the byte offsets of its start, the start of its tail, and its end."""

    pattern: int
    start: int
    tail: int
    end: int


class _Subexpression(NamedTuple):
    """A subexpression's ``first`` and ``last`` positions as bit sets, and whether it can match the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionAutomaton:
    """Glushkov automata for a list of patterns. A position is an atom in a pattern that consumes one byte."""

    def __init__(self, patterns: Sequence[str]) -> None:
        self._bytes: list[list[bool]] = []
        self._follow: list[int] = []
        self.patterns, self.members = [], []
        for pattern in patterns:
            first_position = len(self._follow)
            self.patterns.append(self._parse(pattern))
            self.members.append((1 << len(self._follow)) - (1 << first_position))
        signatures, self.byte_classes = np.unique(
            np.array(self._bytes).T, axis=0, return_inverse=True
        )
        self.reading = [
            sum(1 << position for position in np.flatnonzero(row).tolist())
            for row in signatures
        ]

    def after(self, positions: int) -> int:
        return reduce(or_, map(self._follow.__getitem__, _iter_set_bits(positions)), 0)

    def before(self, positions: int) -> int:
        return sum(
            1 << position
            for position, follow_set in enumerate(self._follow)
            if follow_set & positions
        )

    def _parse(self, pattern: str) -> _Subexpression:
        flags = re.compile(pattern.encode("ascii")).flags
        body = pattern.removeprefix("(?i)")
        tokens = _TOKEN.findall(body)
        if "".join(tokens) != body:
            raise ValueError(
                f"anchors and back-references are not supported: {pattern}"
            )
        root = self._alternatives([*tokens, ")"], 0, flags)[0]
        if root.optional or self.after(root.last) & ~root.last:
            raise ValueError(
                f"a match must not be empty, nor turn incomplete again as it goes on: {pattern}"
            )
        return root

    def _alternatives(
        self, tokens: list[str], index: int, flags: int
    ) -> tuple[_Subexpression, int]:
        """Parse the group body starting at ``index``. Return it with the index after its closing parenthesis."""
        branches = [_Subexpression()]
        while tokens[index] != ")":
            if tokens[index] == "|":
                branches.append(_Subexpression())
                index += 1
            else:
                expr, index = self._repetition(tokens, index, flags)
                branches[-1] = self._then(branches[-1], expr)
        return (
            _Subexpression(
                *(reduce(or_, field) for field in zip(*branches, strict=True))
            ),
            index + 1,
        )

    def _repetition(
        self, tokens: list[str], index: int, flags: int
    ) -> tuple[_Subexpression, int]:
        expr, end = self._atom(tokens, index, flags)
        if not (
            bounds := re.fullmatch(
                r"\{(\d+)(,?)(\d*)\}", _REPEATS.get(tokens[end], tokens[end])
            )
        ):
            return expr, end
        min_repeats = int(bounds[1])
        is_unbounded = bool(bounds[2] and not bounds[3])
        num_copies = (
            max(min_repeats, 1) if is_unbounded else int(bounds[3] or min_repeats)
        )
        copies = [
            expr,
            *(self._atom(tokens, index, flags)[0] for _ in range(1, num_copies)),
        ][:num_copies]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        copies[min_repeats:] = [
            copy._replace(optional=True) for copy in copies[min_repeats:]
        ]
        return reduce(self._then, copies, _Subexpression()), end + 1

    def _atom(
        self, tokens: list[str], index: int, flags: int
    ) -> tuple[_Subexpression, int]:
        if tokens[index].startswith("("):
            return self._alternatives(tokens, index + 1, flags)
        if not re.fullmatch(_ATOM, tokens[index], re.DOTALL):
            raise ValueError(
                f"look-arounds and lazy repeats are not supported: {''.join(tokens[:-1])}"
            )
        atom = re.compile(tokens[index].encode(), flags)
        position = 1 << len(self._follow)
        self._bytes.append(
            [
                byte != SEPARATOR and bool(atom.fullmatch(bytes([byte])))
                for byte in range(256)
            ]
        )
        self._follow.append(0)
        return _Subexpression(position, position, False), index + 1

    def _then(self, left: _Subexpression, right: _Subexpression) -> _Subexpression:
        for position in _iter_set_bits(left.last):
            self._follow[position] |= right.first
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Subexpression(first, last, left.optional and right.optional)


class Automaton:
    """A table-driven DFA for ASCII ``patterns`` with classes, groups, alternation, quantifiers and a leading ``(?i)``.

    Character classes match single bytes. Once a pattern accepts, it must keep accepting as the match is extended:
    ``ab+`` is supported, but ``a(bc)*`` is not.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise AutomatonTooLargeError(
                f"an automaton takes 1 to {MAX_PATTERNS} patterns"
            )
        nfa = _PositionAutomaton(patterns)
        self._classes = nfa.byte_classes.astype(np.uint8)
        self.transitions, self._marks = _minimise_dfa(*_build_search_dfa(nfa))
        self._backward, self._is_start = _build_reverse_dfa(nfa)

    def matches(self, data: np.ndarray, min_tails: Sequence[int]) -> Iterator[Match]:
        """Yield each pattern's matches in ``data`` in order, skipping those whose tail is shorter than its minimum."""
        classes = self._classes[
            np.concatenate(
                [[SEPARATOR], data, [SEPARATOR]], dtype=np.uint8, casting="unsafe"
            )
        ]
        tail_flags = self._marks[self._states(classes)]
        seen_flags = int(np.bitwise_or.reduce(tail_flags))
        classes = memoryview(classes)[1:]
        for pattern, min_tail in enumerate(min_tails):
            start_bit, continue_bit = _tail_flag_bits(pattern)
            if seen_flags & start_bit:
                tail_starts = np.flatnonzero((tail_flags[1:] & start_bit) != 0)
                ends = np.flatnonzero(
                    ((tail_flags[:-1] & (start_bit | continue_bit)) != 0)
                    & ((tail_flags[1:] & continue_bit) == 0)
                )
                for i in np.flatnonzero(ends - tail_starts >= min_tail).tolist():
                    tail_start = int(tail_starts[i])
                    prev_end = int(ends[i - 1]) if i else 0
                    yield Match(
                        pattern,
                        self._start(pattern, classes, prev_end, tail_start),
                        tail_start,
                        int(ends[i]),
                    )

    def _states(self, classes: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that advance in lockstep, each speculatively starting from the initial state. If a
        lane's actual start state differs, it is rescanned until the states converge, usually within one word.
        """
        lanes = np.resize(
            classes, (-(-len(classes) // _LANE_BYTES), _LANE_BYTES)
        ).T.copy()
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        lane_states = np.empty(lanes.shape, table.dtype)
        current = np.zeros(lanes.shape[1], table.dtype)
        for step, column in enumerate(lanes):
            lane_states[step] = current = table[current * num_classes + column]

        states = lane_states.T.ravel()[: len(classes)]
        states_view = memoryview(states)
        table_view = memoryview(table)
        classes_view = memoryview(classes)
        for offset in range(_LANE_BYTES, len(states_view), _LANE_BYTES):
            while (
                offset < len(states_view)
                and (
                    state := table_view[
                        states_view[offset - 1] * num_classes + classes_view[offset]
                    ]
                )
                != states_view[offset]
            ):
                states_view[offset] = state
                offset += 1
        return states

    def _start(
        self, pattern: int, classes: memoryview, prev_end: int, tail_start: int
    ) -> int:
        """Scan backwards over a match's head to find its leftmost start without overlapping the previous match."""
        state, start = pattern + 1, tail_start
        for offset in range(tail_start, prev_end - 1, -1):
            if (state := self._backward[state][classes[offset]]) == _DEAD:
                break
            if self._is_start[state]:
                start = offset
        return start


class PatternSet:
    """Any number of ``patterns``, compiled into one automaton if they fit, or else several that each scan the input.

    Overlapping patterns cause state explosion, so an oversized set is split in half recursively until each part fits.
    Patterns match independently, so the split does not affect the results.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        self.parts = (
            list(_compile_pattern_groups(patterns, 0, len(patterns)))
            if patterns
            else []
        )

    def matches(self, data: np.ndarray, min_tails: Sequence[int]) -> Iterator[Match]:
        for pattern_slice, automaton in self.parts:
            for pattern, *offsets in automaton.matches(data, min_tails[pattern_slice]):
                yield Match(pattern_slice.start + pattern, *offsets)


def _compile_pattern_groups(
    patterns: Sequence[str], start: int, end: int
) -> Iterator[tuple[slice, Automaton]]:
    try:
        automaton = Automaton(patterns[start:end])
    except AutomatonTooLargeError:
        if end - start == 1:
            raise
        middle = (start + end) // 2
        yield from _compile_pattern_groups(patterns, start, middle)
        yield from _compile_pattern_groups(patterns, middle, end)
    else:
        yield slice(start, end), automaton


def _tail_flag_bits(pattern: int) -> tuple[int, int]:
    """Return the flag bits indicating that a pattern's tail starts at a byte and that it continues at a byte."""
    return 1 << 2 * pattern, 2 << 2 * pattern


def _build_search_dfa(nfa: _PositionAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward DFA's transitions and tail flags. A state is a position set plus the last byte's flags."""
    patterns = [
        (*_tail_flag_bits(index), expr, nfa.members[index])
        for index, expr in enumerate(nfa.patterns)
    ]
    first_positions = reduce(or_, (expr.first for expr in nfa.patterns))

    @cache
    def resolve_state(continued: int, started: int) -> tuple[int, int]:
        active, tail_flags = continued | started, 0
        for start_bit, continue_bit, expr, pattern_mask in patterns:
            if accepting := continued & expr.last or started & expr.last:
                active = active & ~pattern_mask | accepting
                tail_flags = tail_flags | (
                    continue_bit if continued & expr.last else start_bit
                )
        return active, tail_flags

    def successors(state: tuple[int, int]) -> Iterator[tuple[int, int]]:
        follow_set = nfa.after(state[0])
        in_head_mask = sum(
            continue_bit
            for _, continue_bit, expr, _ in patterns
            if not state[0] & expr.last
        )
        for class_positions in nfa.reading:
            active, tail_flags = resolve_state(
                follow_set & class_positions, first_positions & class_positions
            )
            # If a pattern was still in its head, this byte starts the tail: turn its continue bit into a start bit.
            yield active, tail_flags & ~in_head_mask | (tail_flags & in_head_mask) >> 1

    states, transitions = _subset_construction([(0, 0)], successors)
    tail_flags = np.array(
        [tail_flags for _, tail_flags in states],
        np.min_scalar_type(4 ** len(patterns) - 1),
    )
    return np.array(transitions, np.int32), tail_flags


def _build_reverse_dfa(nfa: _PositionAutomaton) -> tuple[list[list[int]], list[bool]]:
    """Return the reverse DFA's transitions and which states mark a match start. Pattern n begins in state n + 1."""
    first_positions = reduce(or_, (expr.first for expr in nfa.patterns))
    predecessors = cache(nfa.before)

    def successors(state: tuple[int, bool]) -> Iterator[tuple[int, bool]]:
        return (
            (
                predecessors(state[0] & class_positions),
                bool(state[0] & class_positions & first_positions),
            )
            for class_positions in nfa.reading
        )

    states, transitions = _subset_construction(
        [(0, False), *((expr.last, False) for expr in nfa.patterns)], successors
    )
    return transitions, [is_start for _, is_start in states]


def _subset_construction[State](
    initial: list[State], successors: Callable[[State], Iterator[State]]
) -> tuple[list[State], list[list[int]]]:
    """Return all reachable states and a transition table of successor ids, indexed by state and byte class."""
    states = list(initial)
    state_ids = {state: state_id for state_id, state in enumerate(initial)}
    transitions = []
    for state in states:
        transitions.append([])
        for successor in successors(state):
            if (state_id := state_ids.setdefault(successor, len(states))) == len(
                states
            ):
                states.append(successor)
            transitions[-1].append(state_id)
        if len(states) > MAX_STATES:
            raise AutomatonTooLargeError(
                f"the patterns need over {MAX_STATES} states; use minimum tails for counted repeats"
            )
    return states, transitions


def _minimise_dfa(
    transitions: np.ndarray, tail_flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement. The initial state keeps id 0."""
    blocks = _factorise_rows(tail_flags[:, None])
    num_blocks = 0
    while num_blocks <= blocks.max():
        num_blocks = blocks.max() + 1
        blocks = _factorise_rows(np.column_stack([blocks, blocks[transitions]]))
    representatives = np.unique(blocks, return_index=True)[1]
    return blocks[transitions[representatives]], tail_flags[representatives]


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Encode each distinct row as an integer, in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


def _iter_set_bits(bit_set: int) -> Iterator[int]:
    while bit_set:
        yield (highest := bit_set.bit_length() - 1)
        bit_set ^= 1 << highest
