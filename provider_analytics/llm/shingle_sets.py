"""Sets of word shingles, and signatures that similar sets share.

A set's shingles are dealt by hash to the segments of its size band.  Two sets
of Jaccard similarity 3/4 or more differ in at most ``d`` shingles, so in at
most ``d`` segments.  Therefore, if each set is indexed by its ``d + 1`` rarest
segments, in one order for all, two similar sets share one.

A segment may also be indexed with its one-deletion neighbourhood: its
shingles, and its shingles less any one.  Two sets that share none of those
differ there in two shingles or more, so it stands for two plain segments.
:func:`allocation` picks what costs least for each band.
"""

from __future__ import annotations

from functools import cache
from math import isqrt

import numpy as np

from provider_analytics.llm.textarrays import BASE, Texts, mixed, shingles

# Least share of shingles that linked sets have in common: 3 of 4.
SHARED, OF = 3, 4
# Cost of comparing sets that share a signature by accident, against that of storing one.
ACCIDENT, COMMON = 3.0, 0.3


def shingle_sets(texts: Texts, n: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text; their texts' numbers; where each text's begin.

    A text of fewer than ``n`` words has one shingle, all its words.
    """
    starts, ends, text = texts.words()
    words = texts.hashes().of(starts, ends)
    rows = np.arange(len(texts.offsets))
    first = np.searchsorted(text, rows)
    found, at = shingles(words, text, n)
    owner = text[at]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))
    whole = np.zeros(len(short), dtype=np.uint64)
    for i in range(n - 1):
        more = first[short] + i < first[short + 1]
        whole[more] = whole[more] * BASE + words[first[short[more]] + i]
    found, owner = np.concatenate([found, mixed(whole + np.uint64(n))]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, owner, np.searchsorted(owner, rows)


def set_keys(found: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found ^ BASE), dtype=np.uint64)])
    return np.where(np.diff(begins) > 0, mixed(sums[begins[1:]] - sums[begins[:-1]]), 0)


def differing(size: int | np.ndarray) -> int | np.ndarray:
    """The most shingles in which a set of this size differs from a linked one, which may be larger."""
    return size * (OF - SHARED) // SHARED


@cache
def allocation(band: int) -> tuple[int, int]:
    """Plain segments and segments with one-deletion neighbourhoods for sets of 2**band to 2**(band + 1) - 1 shingles."""
    size = (2 << band) - 1
    options = []
    for deleting in range(differing(size) // 2 + 2):
        needed = max(0, differing(size) + 1 - 2 * deleting)
        # Full segments seldom agree by accident.  Some to spare keep empty ones, which agree often, out of the index.
        plain = needed + needed // 10 + 4 * isqrt(needed)
        held = size / (plain + deleting) if plain + deleting else 0
        cost = needed * (1 + ACCIDENT * COMMON**held) + deleting * (1 + held) * (1 + ACCIDENT * COMMON ** (held - 1))
        options.append((cost, plain, deleting))
        if not needed:
            break
    return min(options)[1:]


def signatures(found: np.ndarray, begins: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of some sets, and the number of the set that each belongs to.

    ``weight`` tells how common each shingle is; a segment is as rare as its rarest one.
    """
    sizes = np.diff(begins)
    out = []
    # A linked set may be in the next band.  Sets of one or two shingles are linked to equal ones only.
    bands = np.frexp(np.maximum(sizes, 1))[1] - 1
    next_bands = np.frexp(np.maximum(sizes * OF // SHARED, 1))[1] - 1
    for of in (bands, np.where(next_bands > bands, next_bands, -1)):
        for band in np.unique(of[(sizes > 2) & (of >= 0)]):
            sets = np.flatnonzero((of == band) & (sizes > 2))
            plain, deleting = allocation(int(band))
            m = plain + deleting
            at = np.repeat(begins[sets] - np.concatenate([[0], np.cumsum(sizes[sets])[:-1]]), sizes[sets]) + np.arange(sizes[sets].sum())
            # Sums of a segment's shingles name its content; the segment's number goes in, too.
            slot = np.repeat(np.arange(len(sets)), sizes[sets]) * m + (found[at] % np.uint64(m)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            slot, at = slot[order], at[order]
            heads = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            values = mixed(found[at] + BASE)
            content = np.zeros(len(sets) * m, dtype=np.uint64)
            content[slot[heads]] = np.add.reduceat(values, heads)
            # Empty segments are the most common ones.
            common = np.full(len(sets) * m, np.iinfo(np.int64).max)
            common[slot[heads]] = np.minimum.reduceat(weight[at], heads)
            segment = np.tile(np.arange(m, dtype=np.uint64), len(sets))
            name = lambda sums, segment: mixed(sums + mixed(segment + np.uint64(int(band) << 32)))
            names, owner = name(content, segment), np.repeat(sets, m)
            if plain:
                is_plain = segment < plain
                chosen, whose = names[is_plain], owner[is_plain]
                ranked = np.lexsort((chosen, common[is_plain], whose))
                needed = np.maximum(0, differing(sizes[sets]) + 1 - 2 * deleting)
                taken = ranked.reshape(len(sets), plain)[np.arange(plain) < needed[:, None]]
                out.append((chosen[taken], whose[taken]))
            if deleting:
                wide = segment >= plain
                out.append((names[wide], owner[wide]))
                less = slot % m >= plain
                out.append((name(content[slot] - values, (slot % m).astype(np.uint64))[less], owner[slot[less]]))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))
