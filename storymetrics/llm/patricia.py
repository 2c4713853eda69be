"""A Patricia (radix) trie over byte strings that spills whole subtrees to disk."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator


class Node:
    """One edge and the node below it: the bytes on the edge, the children by first byte, the terminal value."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes, value=None, children: dict | None = None):
        self.label, self.value, self.children = label, value, children


def shared_length(a: bytes, b: bytes, start: int) -> int:
    """How many leading bytes ``a`` shares with ``b[start:]``, found by bisection over whole slices."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[start + low : start + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Byte strings with one merged value each.

    ``merge(old, new)`` combines the values of equal strings. When the strings
    held in memory exceed ``budget`` bytes, the largest subtree below the first
    branching node moves to an unnamed temporary file, and later strings with
    its prefix follow it there. ``items()`` yields what stayed in memory and
    then rebuilds each spilled subtree in a trie of its own, under the same
    budget. A single string is never split, so memory is bounded by the budget
    plus the longest string.
    """

    #: Memory of a node besides its label, about.
    NODE_BYTES = 250

    def __init__(self, merge: Callable, budget: int = 128 << 20):
        self.merge, self.budget = merge, budget
        self.root, self.held, self.spilled = Node(b""), 0, {}

    def insert(self, key: bytes, value) -> None:
        for prefix, file in self.spilled.items():
            if key.startswith(prefix):
                pickle.dump((key, value), file)
                return
        self._place(key, value)
        if self.held > self.budget:
            self._spill()

    def _place(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            if node.children is None:
                node.children = {}
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], value)
                self.held += len(key) - at + self.NODE_BYTES
                return
            if not key.startswith(child.label, at):
                n = shared_length(child.label, key, at)
                upper = Node(child.label[:n], None, {child.label[n]: child})
                child.label = child.label[n:]
                node.children[key[at]] = child = upper
                self.held += self.NODE_BYTES
            at += len(child.label)
            node = child
        node.value = value if node.value is None else self.merge(node.value, value)

    def _spill(self) -> None:
        node, prefix = self.root, b""
        while node.value is None and node.children and len(node.children) == 1:
            (node,) = node.children.values()
            prefix += node.label
        if not node.children:
            return
        sizes = {first: sum(len(n.label) + self.NODE_BYTES for n in below(child)) for first, child in node.children.items()}
        first = max(sizes, key=sizes.get)
        child = node.children.pop(first)
        file = tempfile.TemporaryFile()
        for item in walk(child, prefix):
            pickle.dump(item, file)
        self.spilled[prefix + bytes([first])] = file
        self.held -= sizes[first]

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Every string with its value; empties the trie."""
        root, self.root = self.root, Node(b"")
        yield from walk(root, b"")
        del root
        while self.spilled:
            _, file = self.spilled.popitem()
            with file:
                file.seek(0)
                part = PatriciaTrie(self.merge, self.budget)
                try:
                    while True:
                        part.insert(*pickle.load(file))
                except EOFError:
                    pass
            yield from part.items()
        self.held = 0


def below(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack.extend((node.children or {}).values())


def walk(node: Node, prefix: bytes) -> Iterator[tuple[bytes, object]]:
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((child, key) for child in (node.children or {}).values())
