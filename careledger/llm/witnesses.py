"""An append-only Merkle tree that builds each leaf's inclusion proof (witness) incrementally.

Each level has one open group of siblings. A subtree added to the group records the preceding digests as its partial
witness, and its own digest is appended to each existing sibling's witness. A full group is hashed into a parent on the
next level. Completed parts of the tree are never re-read, and all leaves of a subtree share that subtree's witness.

Digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

# One entry per level, from leaf to root, holding the concatenated digests of the left and right siblings.
WITNESS_TYPE = "array<struct<left: string, right: string>>"


def sha256_of(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def compute_merkle_root(leaf: str, witness: Iterable[tuple[str, str]]) -> str:
    """Compute the root digest from a leaf digest and its witness."""
    for left, right in witness:
        leaf = sha256_of(left + leaf + right)
    return leaf


@dataclass(slots=True)
class Subtree:
    """A completed subtree and the digests of the siblings added so far."""

    digest: str
    left: str = ""
    right: str = ""
    parent: Subtree | None = None

    def witness(self) -> list[tuple[str, str]]:
        """Return the sibling digests along the path to the highest completed ancestor."""
        path, node = [], self
        while node.parent:
            path.append((node.left, node.right))
            node = node.parent
        return path


class IncrementalMerkleTree:
    """A Merkle tree in which each group of ``fanout`` consecutive nodes on a level shares a parent."""

    def __init__(self, fanout: int) -> None:
        self._fanout = fanout
        self._open_runs: list[list[Subtree]] = []

    def append(self, digest: str) -> Subtree:
        """Append a leaf, or the precomputed root of an aligned block."""
        leaf = Subtree(digest)
        self._join(leaf, level=0)
        return leaf

    def finish(self, min_height: int = 0) -> str:
        """Hash open groups, even singletons, until one node remains at ``min_height`` or above. Return its digest."""
        level = 0
        while (
            level < max(len(self._open_runs) - 1, min_height)
            or len(self._open_runs[level]) > 1
        ):
            if self._open_runs[level]:
                self._close(level)
            level += 1
        return self._open_runs[level][0].digest

    def _join(self, subtree: Subtree, level: int) -> None:
        if level == len(self._open_runs):
            self._open_runs.append([])
        siblings = self._open_runs[level]
        for sibling in siblings:
            subtree.left += sibling.digest
            sibling.right += subtree.digest
        siblings.append(subtree)
        if len(siblings) == self._fanout:
            self._close(level)

    def _close(self, level: int) -> None:
        children, self._open_runs[level] = self._open_runs[level], []
        parent = Subtree(sha256_of(children[0].digest + children[0].right))
        for child in children:
            child.parent = parent
        self._join(parent, level + 1)
