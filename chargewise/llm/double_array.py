"""A double-array trie over byte strings, followed for many texts at once.

A node's child for byte ``b`` lies at ``base[node] + b``, and is one only if
``check`` names the node there. One step down is thus two array look-ups,
which numpy does for millions of starting points together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class DoubleArray:
    def __init__(self, keys: list[bytes]):
        """``keys`` are distinct and not empty; a match reports the key's position in the list."""
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][byte]
            value[node] = number
        self._pack(children, value)

    def _pack(self, children: list[dict[int, int]], value: list[int]) -> None:
        size = len(children) + 512
        base, check = [0] * size, [-1] * size
        at = [0] * len(children)
        check[0] = 0
        values = [-1] * size
        # Only children fill the first gap; families look from a point that leaves crowded places behind.
        free = roomy = 1
        # Nodes are numbered before their children, so a node's place is known when its turn comes.
        for node, below in enumerate(children):
            if not below:
                continue
            while check[free] != -1:
                free += 1
            if len(below) == 1 and free > 256:
                start = free - min(below)
            else:
                start = roomy
                while any(check[start + byte] != -1 for byte in below):
                    start += 1
                if start - roomy > 64:
                    roomy = start
            if start + 512 > len(check):
                base += [0] * size
                check += [-1] * size
                values += [-1] * size
            base[at[node]] = start
            for byte, child in below.items():
                at[child] = start + byte
                check[start + byte] = at[node]
                values[start + byte] = value[child]
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (base, check, values))

    def matches(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All keys found at ``starts`` that end at or before ``limits``.

        Yields, for key lengths 1, 2, ..., the indexes into ``starts`` and the keys.
        """
        going = np.arange(len(starts))
        places = starts.copy()
        nodes = np.zeros(len(starts), np.int32)
        while len(going):
            inside = places < limits[going]
            going, places, nodes = going[inside], places[inside], nodes[inside]
            following = self.base[nodes] + data[places]
            known = self.check[following] == nodes
            # A leaf has base 0 and could seem to lead to the root's own place.
            known &= following > 0
            going, places, nodes = going[known], places[known] + 1, following[known]
            found = self.value[nodes]
            ends = found >= 0
            yield going[ends], found[ends]
