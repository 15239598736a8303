"""One minimal deterministic automaton for many regular expressions over bytes.

Expressions may use literals, ``\\xHH`` and escaped characters, classes, groups,
``|``, ``?``, ``*``, ``+`` and counted repeats.  The automaton searches: it
reaches its last state, which it never leaves, as soon as any expression has
matched anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Parser:
    """Builds a nondeterministic automaton; a fragment is (first state, last state)."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []  # moves that read nothing

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        self.rest, self.ignore_case = list(reversed(pattern)), ignore_case
        fragment = self.choice()
        if self.rest:
            raise ValueError(f"unbalanced expression: {pattern}")
        return fragment

    def peek(self) -> str:
        return self.rest[-1] if self.rest else ""

    def choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            a, b = self.sequence()
            self.free[first].append(a)
            self.free[b].append(last)
            if self.peek() != "|":
                return first, last
            self.rest.pop()

    def sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self.peek() and self.peek() not in "|)":
            mark = list(self.rest)
            piece = self.item()
            least, most = self.repeats()
            after = self.rest
            for k in range(max(least, most or 1)):
                if k:  # read the item's text again for another copy
                    self.rest = list(mark)
                    piece = self.item()
                self.free[last].append(piece[0])
                if k >= least:
                    self.free[last].append(piece[1])
                if most is None and k == max(least, 1) - 1:
                    self.free[piece[1]].append(piece[0])
                last = piece[1]
            self.rest = after
        return first, last

    def repeats(self) -> tuple[int, int | None]:
        sign = self.peek()
        if sign and sign in "?*+":
            self.rest.pop()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign == "{":
            text = ""
            while (c := self.rest.pop()) != "}":
                text += c
            least, comma, most = text[1:].partition(",")
            return int(least), int(most) if most else None if comma else int(least)
        return 1, 1

    def item(self) -> tuple[int, int]:
        c = self.rest.pop()
        if c == "(":
            fragment = self.choice()
            if not self.rest or self.rest.pop() != ")":
                raise ValueError("a group isn't closed")
            return fragment
        chars = self.char_class() if c == "[" else {self.char(c)}
        if self.ignore_case:
            chars |= {ord(f) for x in chars if x < 128 for f in (chr(x).lower(), chr(x).upper())}
        first, last = self.state(), self.state()
        self.moves[first].append((frozenset(chars), last))
        return first, last

    def char(self, c: str) -> int:
        if c == "\\":
            c = self.rest.pop()
            if c == "x":
                return int(self.rest.pop() + self.rest.pop(), 16)
        if ord(c) > 127:
            raise ValueError("expressions are over ASCII characters")
        return ord(c)

    def char_class(self) -> set[int]:
        chars: set[int] = set()
        while (c := self.rest.pop()) != "]":
            low = self.char(c)
            if self.peek() == "-" and len(self.rest) > 1 and self.rest[-2] != "]":
                self.rest.pop()
                chars |= set(range(low, self.char(self.rest.pop()) + 1))
            else:
                chars.add(low)
        return chars


@dataclass(frozen=True)
class ByteAutomaton:
    """``table[state * width + classes[byte]]`` is the next state; it starts in 0."""

    classes: np.ndarray
    table: np.ndarray
    width: int
    matched: int
    cuts: np.ndarray
    """Which ASCII bytes lead to state 0 from anywhere: no match contains them."""


def compile_patterns(patterns: list[tuple[str, bool]]) -> ByteAutomaton:
    """Compile (expression, ignore case) pairs by subset construction and minimise."""
    parser = _Parser()
    fragments = [parser.add(*p) for p in patterns]
    starts, accepting = [f[0] for f in fragments], {f[1] for f in fragments}

    def closure(state: int) -> frozenset[int]:
        states, todo = {state}, [state]
        while todo:
            for t in parser.free[todo.pop()]:
                if t not in states:
                    states.add(t)
                    todo.append(t)
        # Only states that read a byte or accept tell sets apart.
        return frozenset(s for s in states if parser.moves[s] or s in accepting)

    # Bytes that occur in the same sets of all moves behave alike.
    sets = sorted({s for moves in parser.moves for s, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    example = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]

    first = frozenset().union(*map(closure, starts))
    steps = [[frozenset().union(*(closure(t) for chars, t in moves if byte in chars)) for byte in example]
             for moves in parser.moves]
    numbers, order, table = {first: 0}, [first], []
    for states in order:  # grows while it is read
        row = []
        for c in range(len(example)):
            after = first.union(*(steps[s][c] for s in states if s >= 0))
            if after & accepting:
                after = frozenset([-1])
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        if states == frozenset([-1]):
            row = [numbers[states]] * len(example)
        table.append(row)
    moves = np.array(table)
    end = numbers.get(frozenset([-1]), -1)

    # Split groups of states until all of a group move to the same groups.
    group = (np.arange(len(moves)) == end).astype(np.int64)
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    swap = np.arange(group.max() + 1)  # the start becomes state 0
    swap[[0, group[0]]] = swap[[group[0], 0]]
    group = swap[group]
    small = np.zeros((group.max() + 1, len(example)), dtype=np.int32)
    small[group] = group[moves]
    matched = int(group[end]) if end >= 0 else -1
    resets = (np.delete(small, matched, axis=0) == 0).all(axis=0) if end >= 0 else np.ones(len(example), bool)
    return ByteAutomaton(classes.astype(np.uint8), small.ravel(), len(example), matched,
                         resets[classes] & (np.arange(256) < 128))


def matching_stretches(automaton: ByteAutomaton, data: np.ndarray, texts: np.ndarray,
                       length: int = 256) -> list[tuple[int, int]]:
    """(start, end) of the stretches of ``data`` in which an expression matches.

    ``texts`` holds len+1 offsets of the texts in ``data``.  Each text is cut,
    about every ``length`` bytes, behind a byte that no match contains, and all
    stretches are read side by side, a byte of each at a time.
    """
    cuts = np.flatnonzero(automaton.cuts[data]) + 1
    marks = np.searchsorted(cuts, np.arange(length, len(data), length))
    begins = np.unique(np.concatenate([texts[:-1], cuts[np.unique(marks[marks < len(cuts)])]]))
    begins = begins[begins < len(data)]
    sizes = np.diff(np.append(begins, len(data)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    read = automaton.classes[data]
    state = np.zeros(len(begins), dtype=np.int32)
    active, step = len(begins), 0
    rising = -sizes
    while active > 16:
        state[:active] = automaton.table[state[:active] * automaton.width + read[begins[:active] + step]]
        step += 1
        active = int(np.searchsorted(rising, -step, "left"))
    table = automaton.table.tolist() if active else []
    for i in range(active):  # the few long ones, one after another
        s = int(state[i])
        for c in read[begins[i] + step:begins[i] + sizes[i]].tobytes():
            s = table[s * automaton.width + c]
        state[i] = s
    found = np.flatnonzero(state == automaton.matched)
    return sorted(zip(begins[found].tolist(), (begins[found] + sizes[found]).tolist(), strict=True))
