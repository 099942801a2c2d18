"""Regular expressions compiled together into one minimal deterministic automaton over bytes.

The syntax is the regular core: literals, ``\\xHH`` and escaped characters,
``.``, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``,
``{m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

Edge = tuple[frozenset[int] | None, int]  # the bytes it takes (None: takes nothing), where it leads


class _Nfa:
    """Thompson's construction while reading the pattern."""

    def __init__(self) -> None:
        self.edges: list[list[Edge]] = []

    def node(self) -> int:
        self.edges.append([])
        return len(self.edges) - 1

    def read(self, pattern: str, any_case: bool) -> tuple[int, int]:
        self.rest, self.any_case = list(reversed(pattern)), any_case
        ends = self._either()
        if self.rest:
            raise ValueError(f"unbalanced ) in {pattern!r}")
        return ends

    def _next(self, char: str) -> bool:
        if self.rest and self.rest[-1] == char:
            self.rest.pop()
            return True
        return False

    def _either(self) -> tuple[int, int]:
        first, last = self.node(), self.node()
        while True:
            start = at = self.node()
            while self.rest and self.rest[-1] not in "|)":
                a, b = self._repeated()
                self.edges[at].append((None, a))
                at = b
            self.edges[first].append((None, start))
            self.edges[at].append((None, last))
            if not self._next("|"):
                return first, last

    def _repeated(self) -> tuple[int, int]:
        here = list(self.rest)
        ends = self._atom()
        least, most = 1, 1
        if self._next("?"):
            least, most = 0, 1
        elif self._next("*"):
            least, most = 0, None
        elif self._next("+"):
            least, most = 1, None
        elif self._next("{"):
            bounds = ""
            while not self._next("}"):
                bounds += self.rest.pop()
            low, comma, high = bounds.partition(",")
            least, most = int(low), int(high) if high else None if comma else int(low)
        else:
            return ends
        after = self.rest
        first = at = self.node()
        last = self.node()
        for i in range(max(least, most or 0, 1) + (most is None and least > 0)):  # each copy reads the atom anew
            self.rest = list(here)
            a, b = self._atom()
            if i >= least:
                self.edges[at].append((None, last))
            self.edges[at].append((None, a))
            at = b
        if most is None:
            self.edges[at].append((None, a))
        self.edges[at].append((None, last))
        self.rest = after
        return first, last

    def _atom(self) -> tuple[int, int]:
        if self._next("("):
            ends = self._either()
            if not self._next(")"):
                raise ValueError("unbalanced (")
            return ends
        taken = self._class() if self._next("[") else frozenset(range(256)) if self._next(".") else {self._byte()}
        if self.any_case:
            taken = {b for c in taken for b in (c, c ^ 32 if chr(c).isalpha() and c < 128 else c)}
        a, b = self.node(), self.node()
        self.edges[a].append((frozenset(taken), b))
        return a, b

    def _byte(self) -> int:
        char = self.rest.pop()
        if char == "\\" and self._next("x"):
            return int(self.rest.pop() + self.rest.pop(), 16)
        return ord(self.rest.pop() if char == "\\" else char)

    def _class(self) -> set[int]:
        negated, taken = self._next("^"), set()
        while not self._next("]"):
            low = high = self._byte()
            if len(self.rest) > 1 and self.rest[-1] == "-" and self.rest[-2] != "]":
                self.rest.pop()
                high = self._byte()
            taken |= set(range(low, high + 1))
        return set(range(256)) - taken if negated else taken


@dataclass
class Automaton:
    """``next[state * 256 + byte]`` is the next state times 256; ``accepts[state]`` names the patterns that end there.

    States from ``first_accepting`` on accept something, ``start`` is where a
    scan begins, and nothing leads out of ``dead`` (-1: no such state).  All
    states are given times 256.
    """

    next: list[int]
    accepts: dict[int, tuple[int, ...]]
    start: int
    first_accepting: int
    dead: int

    def longest(self, data: bytes, positions: range) -> int:
        """How many of the bytes at ``positions`` the longest match takes, reading in that order, or -1."""
        state, end = self.start, 0 if self.start >= self.first_accepting else -1
        for taken, at in enumerate(positions, 1):
            state = self.next[state + data[at]]
            if state >= self.first_accepting:
                end = taken
            elif state == self.dead:
                break
        return end


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all ``patterns``, given with whether letters match in either case.

    With ``anywhere`` a match may begin at any byte, so that one pass over a
    text visits an accepting state wherever any pattern ends.  With
    ``backwards`` the automaton reads the reversed language, from a match's end.
    """
    nfa = _Nfa()
    ends = [nfa.read(*p) for p in patterns]
    edges = nfa.edges
    if backwards:
        edges = [[] for _ in nfa.edges]
        for a, out in enumerate(nfa.edges):
            for taken, b in out:
                edges[b].append((taken, a))
        ends = [(b, a) for a, b in ends]
    final = {b: i for i, (_, b) in enumerate(ends)}

    @cache
    def reached(node: int) -> frozenset[int]:
        """What can be reached from ``node`` without taking a byte, as far as it takes one or is an end."""
        found, todo = {node}, [node]
        while todo:
            for taken, b in edges[todo.pop()]:
                if taken is None and b not in found:
                    found.add(b)
                    todo.append(b)
        return frozenset(n for n in found if n in final or any(taken is not None for taken, _ in edges[n]))

    # Bytes that every class takes or leaves together are told apart only at the end.
    classes = {taken for out in edges for taken, _ in out if taken is not None}
    kinds: dict[tuple[bool, ...], list[int]] = {}
    for byte in range(256):
        kinds.setdefault(tuple(byte in c for c in classes), []).append(byte)
    samples = [k[0] for k in kinds.values()]

    leads = {(n, byte): [reached(b) for taken, b in out if taken is not None and byte in taken]
             for n, out in enumerate(edges) for byte in samples}
    first = frozenset().union(*(reached(a) for a, _ in ends))
    again = first if anywhere else frozenset()
    sets, table = {first: 0}, []
    todo = [first]
    for nodes in todo:  # subset construction; todo grows meanwhile
        row = []
        for byte in samples:
            to = again.union(*(nearby for n in nodes for nearby in leads[n, byte]))
            if to not in sets:
                sets[to] = len(sets)
                todo.append(to)
            row.append(sets[to])
        table.append(row)
    steps = np.array(table)
    accepted = [tuple(sorted(final[n] for n in nodes if n in final)) for nodes in todo]

    # Minimisation: split classes of states until all states of a class lead to the same classes.
    order = {a: i for i, a in enumerate(sorted(set(accepted)))}
    group = np.array([order[a] for a in accepted])
    while True:
        _, finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer.ravel()
    members = [int(np.flatnonzero(group == g)[0]) for g in range(group.max() + 1)]
    members.sort(key=lambda s: bool(accepted[s]))
    number = {int(group[s]): i for i, s in enumerate(members)}
    wide = np.zeros((len(members), 256), dtype=np.int64)
    for column, same in enumerate(kinds.values()):
        wide[:, same] = np.array([number[int(group[steps[s, column]])] * 256 for s in members])[:, None]
    accepts = {i * 256: accepted[s] for i, s in enumerate(members) if accepted[s]}
    dead = next((i * 256 for i, s in enumerate(members) if not accepted[s] and (wide[i] == i * 256).all()), -1)
    states = range(0, 256 * len(members), 256)
    shared = dict(zip(states, states))  # one object per state keeps the table small
    return Automaton([shared[s] for s in wide.ravel().tolist()], accepts, number[int(group[0])] * 256,
                     (len(members) - len(accepts)) * 256, dead)
