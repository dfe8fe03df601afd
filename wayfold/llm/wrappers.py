"""Wrapper induction: union-free regular expressions that describe a host's page template.

An expression is a sequence of terms. A term is either text or an element containing a nested
sequence. It can be optional and can end a repeated group; alternation is not supported. A single
page's token stream is already a valid expression. Aligning it with another one generalises it:

- a text mismatch turns a literal into a slot;
- a mismatch where the same terms occur again turns them into a repeated group;
- any other mismatch marks the terms found on only one side as optional.

A term that only changes position among its siblings is treated as the same term and kept once.
Wrappers merge in the same way, so a host's pages can be aggregated under any partitioning.
Unclosed elements can nest arbitrarily deep, so traversal is iterative rather than recursive.
"""

import json
from collections import defaultdict, deque
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

import xxhash

TEXT_KEY = "#text"

# Maximum number of terms in a repeated group. Longer repeats are not collapsed.
_MAX_GROUP_LENGTH = 4


@dataclass(slots=True, eq=False)
class Term:
    """A text or element node in a wrapper, with statistics on the content it matched.

    ``repeat`` is the length of the repeated group ending at this term, or 0. ``literal`` is a
    checksum of the text if it is constant, or None for a slot. ``blocks`` holds the indices of
    the text blocks in the single page the term was parsed from.
    """

    key: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeat: int = 0
    literal: int | None = None
    n_pages: int = 1
    n_chars: int = 0
    n_link_chars: int = 0
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def dumps(self) -> str:
        """Serialise the wrapper as a flat JSON list, excluding page-specific ``blocks``."""
        return json.dumps(
            [term._stored() for term in self.walk()], separators=(",", ":")
        )

    def _stored(self) -> list:
        structure = (
            self.key,
            len(self.children),
            self.optional,
            self.repeat,
            self.literal,
        )
        return [*structure, self.n_pages, self.n_chars, self.n_link_chars]

    @classmethod
    def loads(cls, json_str: str) -> "Term":
        rows = json.loads(json_str)
        terms = [cls(key, [], *rest) for key, _, *rest in rows]
        child_offset = 1
        for term, (_, n_children, *_) in zip(terms, rows):
            term.children = terms[child_offset : child_offset + n_children]
            child_offset += n_children
        return terms[0]

    def __str__(self) -> str:
        rendered: dict[Term, str] = {}
        for term in reversed(self.walk()):
            rendered[term] = term._spelled(
                [rendered.pop(child) for child in term.children]
            )
        return rendered[self]

    def _spelled(self, children: list[str]) -> str:
        if self.key == TEXT_KEY:
            return "#slot" if self.literal is None else "#literal"
        parts = []
        for child, text in zip(self.children, children):
            parts.append(f"({text})?" if child.optional else text)
            if child.repeat:
                group_start = max(0, len(parts) - child.repeat)
                parts[group_start] = f"({parts[group_start]}"
                parts[-1] += ")+"
        return f"<{self.key}>{''.join(parts)}</>"


def get_path_hashes(wrapper: Term) -> frozenset[int]:
    """Return the hash of each term's key path from the root."""
    return frozenset(path_hash for _, path_hash in _walk_with_paths(wrapper))


def remove_paths(wrapper: Term, paths: Container[int]) -> Term:
    """Remove the terms at ``paths`` (see :func:`get_path_hashes`) from a wrapper in place."""
    for term, path in _walk_with_paths(wrapper):
        term.children = [
            child for child in term.children if _hash_path(child, path) not in paths
        ]
    return wrapper


def _walk_with_paths(wrapper: Term) -> Iterator[tuple[Term, int]]:
    stack = [(wrapper, 0)]
    while stack:
        term, path = stack.pop()
        yield term, path
        stack += [(child, _hash_path(child, path)) for child in term.children]


def _hash_path(term: Term, parent_path: int) -> int:
    return xxhash.xxh64_intdigest(term.key.encode(), parent_path) >> 1


def align(
    ours: list[Term], theirs: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by key, matching in-order terms first and reordered terms second."""
    pairs = list(_align_in_order(ours, theirs))
    if len(pairs) == max(len(ours), len(theirs)):
        return pairs
    unmatched = defaultdict(deque)
    for index, (left, right) in enumerate(pairs):
        if not left:
            unmatched[right.key].append(index)
    for index, (left, right) in enumerate(pairs):
        if left and not right and unmatched.get(left.key):
            match_index = unmatched[left.key].popleft()
            pairs[index], pairs[match_index] = (left, pairs[match_index][1]), (
                None,
                None,
            )
    return [pair for pair in pairs if any(pair)]


def _align_in_order(
    ours: list[Term], theirs: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned pairs in order, skipping as few terms as possible after a mismatch."""
    i = j = 0
    while i < len(ours) or j < len(theirs):
        if i < len(ours) and j < len(theirs) and ours[i].key == theirs[j].key:
            yield ours[i], theirs[j]
            i, j = i + 1, j + 1
        else:
            next_i, next_j = _find_next_match(ours, theirs, i, j)
            yield from ((term, None) for term in ours[i:next_i])
            yield from ((None, term) for term in theirs[j:next_j])
            i, j = next_i, next_j


def _find_next_match(
    ours: list[Term], theirs: list[Term], i: int, j: int
) -> tuple[int, int]:
    our_keys, their_keys = {}, {}
    for offset in range(max(len(ours) - i, len(theirs) - j)):
        for terms, index, seen in (
            (ours, i + offset, our_keys),
            (theirs, j + offset, their_keys),
        ):
            if index < len(terms):
                key = terms[index].key
                seen.setdefault(key, index)
                if key in our_keys and key in their_keys:
                    return our_keys[key], their_keys[key]
    return len(ours), len(theirs)


def generalise(ours: Term, theirs: Term, same_page: bool = False) -> Term:
    """Generalise ``ours`` in place to also match ``theirs``, which must not be reused."""
    stack = [(ours, theirs)]
    while stack:
        target, source = stack.pop()
        target.optional |= source.optional
        target.repeat = max(target.repeat, source.repeat)
        if target.literal != source.literal:
            target.literal = None
        target.n_chars += source.n_chars
        target.n_link_chars += source.n_link_chars
        if same_page:
            target.blocks += source.blocks
        else:
            target.n_pages += source.n_pages
        if target.children or source.children:
            pairs, target.children = align(target.children, source.children), []
            for left, right in pairs:
                target.children.append(left or right)
                if left and right:
                    stack.append((left, right))
                else:
                    target.children[-1].optional = True
    return ours


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive runs of terms with the same keys into repeated groups."""
    collapsed: list[Term] = []
    keys: list[str] = []
    for term in terms:
        collapsed.append(term)
        keys.append(term.key)
        for size in range(1, min(_MAX_GROUP_LENGTH, len(keys) // 2) + 1):
            if keys[-size:] == keys[-2 * size : -size]:
                for first, duplicate in zip(
                    collapsed[-2 * size : -size], collapsed[-size:]
                ):
                    generalise(first, duplicate, same_page=True)
                del collapsed[-size:], keys[-size:]
                collapsed[-1].repeat = max(collapsed[-1].repeat, size)
                break
    return collapsed
