"""Lists of edits that share their beginnings.

An edit list is its last edit and a link to the list before it, so extending a list
copies nothing. Each list also links to the ones 2, 4, 8, ... edits before it and
carries a hash of all its edits. Where two lists part is then found in a logarithmic
number of steps, and the hashes' answer is checked against the edits themselves."""

from __future__ import annotations

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """One list of edits; ``Edits()`` is the empty one."""

    __slots__ = ("edit", "length", "code", "up")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit = edit
        if before is None:
            self.length, self.code, self.up = 0, 0, []
            return
        self.length = before.length + 1
        self.code = (before.code * _BASE + ord(edit)) % _MODULUS
        self.up = [before]
        while len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, length: int) -> Edits:
        """The list of its first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def since(self, start: Edits) -> str:
        """The edits after ``start``, one of the lists it extends."""
        found, node = [], self
        while node is not start:
            found.append(node.edit)
            node = node.up[0]
        return "".join(reversed(found))


def _parted(a: Edits, b: Edits, same) -> tuple[Edits, Edits]:
    """Where two lists of one length that are not the ``same`` part: both up to the first edit after that."""
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and not same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def comes_before(x: Edits, y: Edits) -> bool:
    """Whether ``x`` sorts before ``y`` as text."""
    length = min(x.length, y.length)
    a, b = x.first(length), y.first(length)
    if a.code != b.code:
        a, b = _parted(a, b, lambda p, q: p.code == q.code)
    # Equal hashes do not prove equal edits: compare them back to the list that both extend.
    order = 0
    while a is not b:
        order = (a.edit > b.edit) - (a.edit < b.edit) or order
        a, b = a.up[0], b.up[0]
    return order < 0 or order == 0 and x.length < y.length


def common_start(x: Edits, y: Edits) -> Edits:
    """The longest list that both extend."""
    length = min(x.length, y.length)
    a, b = x.first(length), y.first(length)
    return a if a is b else _parted(a, b, lambda p, q: p is q)[0].up[0]


def rerooted(lists: list[Edits], start: Edits) -> tuple[Edits, list[Edits]]:
    """A new empty list, and ``lists`` without their beginning ``start`` as its
    extensions, still sharing what else they shared."""
    root = Edits()
    fresh = {id(start): root}
    found = []
    for node in lists:
        behind = []
        while id(node) not in fresh:
            behind.append(node)
            node = node.up[0]
        copy = fresh[id(node)]
        for node in reversed(behind):
            copy = fresh[id(node)] = Edits(copy, node.edit)
        found.append(copy)
    return root, found
