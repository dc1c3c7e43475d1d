"""Re-Pair grammars of many word sequences at once: frequent pairs become rules, then pairs of rules."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A round that shortens the sequences by less than this share ends the search for pairs.
WORTHWHILE = 0.01


@dataclass
class Grammar:
    """Rules and what is left of the sequences after replacing pairs.

    Symbols below ``n_words`` are word ids.  Rule ``i`` is symbol ``n_words + i``: it derives
    what ``left[i]`` and then ``right[i]`` derive, in all ``size[i]`` words, and occurs at
    word ``first[i]`` among other places.  ``rounds`` holds the number of rules before each
    round; a rule's parts come from earlier rounds.  ``symbols``, ``starts`` and ``owners``
    are the remaining symbols with their first words and sequences.
    """

    n_words: int
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    first: np.ndarray
    rounds: list[int]
    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def repair(words: np.ndarray, owners: np.ndarray, n_words: int) -> Grammar:
    """Replace repeated pairs by rules, the more frequent of two overlapping pairs first.

    ``words`` holds all sequences one after the other, ``owners`` the sequence of each word.
    All pairs that no more frequent pair overlaps are replaced in one round.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    left, right, size, first, rounds = [], [], [], [], [0]
    while len(symbols) > 1:
        keys = symbols[:-1] * (n_words + rounds[-1]) + symbols[1:]
        inside = np.flatnonzero(owners[:-1] == owners[1:])
        pairs, codes, counts = np.unique(keys[inside], return_inverse=True, return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(1, len(pairs) + 1)
        weight = np.zeros(len(symbols) + 1, np.int64)  # of the pair at each place, with one place before the first
        weight[inside + 1] = np.where(counts > 1, rank, 0)[codes]
        here = weight[1:-1]
        places = np.arange(len(here))
        stretch = np.maximum.accumulate(np.where(here != weight[:-2], places, 0))  # "a a a" holds the pair "a a" at overlapping places
        chosen = np.flatnonzero((here > 0) & (here >= weight[:-2]) & (here >= weight[2:]) & ((places - stretch) % 2 == 0))
        made, at, rule, uses = np.unique(keys[chosen], return_index=True, return_inverse=True, return_counts=True)
        kept = uses > 1
        if not kept.any():
            break
        chosen, rule = chosen[kept[rule]], (np.cumsum(kept) - 1)[rule[kept[rule]]]
        one = np.searchsorted(rule[np.argsort(rule, kind="stable")], np.arange(kept.sum()))
        one = chosen[np.argsort(rule, kind="stable")[one]]
        ends = np.append(starts[1:], len(words))
        left.append(symbols[one])
        right.append(symbols[one + 1])
        first.append(starts[one])
        size.append(ends[one + 1] - starts[one])
        symbols[chosen] = n_words + rounds[-1] + rule
        stay = np.ones(len(symbols), dtype=bool)
        stay[chosen + 1] = False
        symbols, starts, owners = symbols[stay], starts[stay], owners[stay]
        rounds.append(rounds[-1] + len(one))
        if len(chosen) < WORTHWHILE * len(stay):
            break
    joined = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return Grammar(n_words, joined(left), joined(right), joined(size), joined(first), rounds, symbols, starts, owners)


def halves(grammar: Grammar, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fold what is left of each sequence into a balanced tree.

    Returns the first word, the first word of the right half and the end of every node;
    ``n_words`` is the length of all sequences together.
    """
    starts, owners = grammar.starts, grammar.owners
    ends = np.append(starts[1:], n_words)
    begin, middle, end = [], [], []
    while len(starts) > 1:
        new = np.append(True, owners[1:] != owners[:-1])
        at = np.arange(len(starts)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        lower = np.flatnonzero((at[:-1] % 2 == 0) & ~new[1:])
        if not lower.size:
            break
        begin.append(starts[lower])
        middle.append(starts[lower + 1])
        end.append(ends[lower + 1])
        ends[lower] = ends[lower + 1]
        stay = np.ones(len(starts), dtype=bool)
        stay[lower + 1] = False
        starts, ends, owners = starts[stay], ends[stay], owners[stay]
    joined = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return joined(begin), joined(middle), joined(end)
