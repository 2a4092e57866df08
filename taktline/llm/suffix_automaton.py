"""Online detection of squares (tandem repeats) using a suffix automaton with its suffix links in a link-cut tree.

A state represents the substrings that share a set of end positions, and is coloured with the last of those positions.
States of the same colour form a path of suffix links, stored as one splay tree. Appending an item recolours the path
from its new state to the root, visiting an amortized logarithmic number of such paths (Sleator and Tarjan, 1983).

If it enters a path of colour ``e`` at a state of length ``n``, the longest suffix that also ends at ``e`` has length
``n`` and has not occurred since. If ``e`` is at most ``n`` items back, the two occurrences are adjacent or overlap, and
form a square whose smallest period is that distance. This finds every square with a primitive root, because such a root
has no interior occurrence in its own square.
"""

from collections.abc import Hashable, Iterator, Sequence

_NONE, _ROOT = 0, 1


class _LinkCutTree:
    """A link-cut tree. ``up`` is the splay-tree parent or the path-parent pointer; splay roots store the colour."""

    def __init__(self, n_nodes: int):
        self.left, self.right, self.up, self.colour = (
            [_NONE] * n_nodes for _ in range(4)
        )

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the same colour as ``node``."""
        self._splay(node)
        left_child = self.left[node]
        self.left[new_node], self.up[left_child] = left_child, new_node
        self.left[node], self.up[new_node] = new_node, node

    def attach(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Add a leaf and recolour its path to the root. Return the entry node and old colour of each path visited."""
        visited, child, node = [], leaf, parent
        self.up[leaf] = parent
        while node != _NONE:
            self._splay(node)
            visited.append((node, self.colour[node]))
            # The deeper part of this path is split off as a separate path and keeps the old colour.
            self.colour[self.right[node]] = self.colour[node]
            self.right[node] = child
            child, node = node, self.up[node]
        self.colour[child] = colour
        return visited

    def _splay(self, node: int) -> None:
        left, right, up = self.left, self.right, self.up
        root = node
        while left[parent := up[node]] == node or right[parent] == node:
            root, grandparent = parent, up[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        self.colour[node] = self.colour[root]

    def _rotate(self, node: int) -> None:
        left, right, up = self.left, self.right, self.up
        parent = up[node]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        up[inner_child], up[parent], up[node] = parent, node, grandparent


class SuffixAutomaton:
    """An incrementally built suffix automaton for a sequence of at most ``capacity`` items."""

    def __init__(self, capacity: int):
        self._moves: list[dict] = [{}, {}]
        self._length = [0, 0]
        self._link = [_NONE, _NONE]
        self._last = _ROOT
        self._tree = _LinkCutTree(2 * capacity + 2)

    def append(self, item: Hashable) -> list[tuple[int, int]]:
        """Append an item and return ``(period, length)`` for each repetition of two or more periods ending at it."""
        transitions = self._moves
        length = self._length
        link = self._link
        end, state = length[self._last], self._last
        self._last = new_state = self._add_state({}, end + 1, _ROOT)
        while state != _NONE and item not in transitions[state]:
            transitions[state][item] = new_state
            state = link[state]
        if state != _NONE:
            link[new_state] = self._state_after(state, item)
        visited = self._tree.attach(new_state, link[new_state], end)
        return [
            (end - prev, end - prev + length[node])
            for node, prev in visited
            if 0 < end - prev <= length[node]
        ]

    def _add_state(self, transitions: dict, length: int, link: int) -> int:
        self._moves.append(transitions)
        self._length.append(length)
        self._link.append(link)
        return len(self._link) - 1

    def _state_after(self, state: int, item: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``item``, cloning a state if needed."""
        transitions, link = self._moves, self._link
        target = transitions[state][item]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        link[target] = clone = self._add_state(
            transitions[target].copy(), length, link[target]
        )
        self._tree.insert_above(target, clone)
        while transitions[state].get(item) == target:
            transitions[state][item] = clone
            state = link[state]
        return clone


def runs_of(items: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for every run: a square extended in both directions while its period holds."""
    automaton = SuffixAutomaton(len(items))
    for next_index, item in enumerate(items, 1):
        for period, length in automaton.append(item):
            if (
                next_index == len(items)
                or items[next_index] != items[next_index - period]
            ):
                yield next_index - length, length, period
