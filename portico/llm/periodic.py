"""Passages that repeat themselves over and over, found on a grammar of the words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.llm.grammar import Grammar, halves, repair

SLICE_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 22


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Stretches of words that repeat with some period, and each text without the repeats.

    Words are separated by ASCII white space and compared exactly.  A run is a stretch of at
    least ``min_words`` words and ``min_repeats`` times its smallest period that cannot be
    extended on either side.  ``min_words`` must be 5 or more and ``min_repeats`` 4 or more.

    Returns, for every row, the id (as given, null or repeated too), ``n_words``, ``runs``
    (an array of ``start``, the number of its first word, ``length`` and ``period``, sorted
    by start and period) and ``collapsed``: the text without the words that some run holds
    after its first period, joined by single blanks.  A null text counts as empty: no words,
    no runs, an empty ``collapsed``.

    Texts are not shuffled.  Each task builds one grammar for some MB of texts, so a passage
    that many of them share is searched once.
    """
    if min_words < 5 or min_repeats < 4:
        raise ValueError("runs need at least 5 words and 4 repeats")
    key = docs.schema[id_col].dataType.simpleString()
    schema = f"id {key}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                until = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
                part = batch.slice(at, until - at)
                yield pa.RecordBatch.from_arrays([part.column("id"), *_described(part.column("text"), min_words, min_repeats)], ["id", "n_words", "runs", "collapsed"])
                at = until

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One line per document on its runs, with hashes by which two reports are compared.

    Returns the id, ``n_runs``, the run that repeats most often (``start``, ``length``,
    ``period`` and ``exponent_milli``, a thousand times length by period; the earliest and
    then shortest period on ties, null without runs), ``runs_sha256`` over lines of start,
    length and period, and ``collapsed_sha256`` over the text without its repeats.
    """
    found = periodic_runs(docs, id_col, text_col)
    # Fractions are compared by cross products, exactly; the runs come in the order that settles ties.
    most = F.expr("aggregate(runs, runs[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    found = found.select(id_col, F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, most).alias("most"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(id_col, "n_runs", "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def _described(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(texts)
    owners, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    owners, words = owners[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    counts = np.bincount(owners, minlength=len(texts))
    offsets = np.append(0, np.cumsum(counts))
    start, length, period = find_runs(words.indices.to_numpy(), owners, len(words.dictionary), min_words, min_repeats)

    change = np.zeros(len(owners) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    lists = pa.ListArray.from_arrays(_offsets(owners[kept], len(texts)), words.dictionary.take(words.indices.filter(pa.array(kept))))

    owner = owners[start] if len(start) else np.empty(0, np.int64)
    rows = pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(_offsets(owner, len(texts)), rows), pc.binary_join(lists, " ")


def _offsets(owners: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(np.bincount(owners, minlength=n))), pa.int32())


def find_runs(words: np.ndarray, owners: np.ndarray, n_words: int, min_words: int = 6, min_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run of sequences that lie one after the other.

    A run either crosses the middle of some rule of the grammar or the middle of a node of
    the tree over what the grammar leaves.  Each middle is searched once, at one place; runs
    of rules are then carried to all places that derive from the rule, where parts of one
    run, cut off at the ends of smaller rules, are merged.
    """
    grammar = repair(words, owners, n_words)
    sizes = np.concatenate([np.ones(n_words, np.int64), grammar.size])
    begin, middle, end = halves(grammar, len(words))
    found = _crossing(words, np.append(grammar.first, begin), np.append(grammar.first + sizes[grammar.left], middle),
                      np.append(grammar.first + grammar.size, end), min_words, min_repeats)
    start, length, period = _placed(grammar, sizes, *found)
    return _merged(start, length, period)


def _crossing(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Runs within ``begin`` to ``end`` that hold the words on both sides of ``middle``.

    Returns the node, start, length and period of each.  The longer side of a run holds at
    least two periods, and at least three words.  So the two words next to the middle occur
    again one period further on that side: only such distances are tried.
    """
    large = np.flatnonzero(end - begin >= min_words)
    n = len(words)
    pairs = np.unique(words[:-1].astype(np.int64) * (words.max(initial=0) + 1) + words[1:], return_inverse=True)[1]
    keys = pairs * n + np.arange(n - 1) if n > 1 else np.empty(0, np.int64)
    order = np.sort(keys)
    found = []
    share = np.cumsum((end - begin)[large]) // PAIRS_AT_ONCE
    for part in np.split(large, np.flatnonzero(np.diff(share)) + 1):
        b, m, e = begin[part], middle[part], end[part]
        most = (e - b) // min_repeats
        tries = []
        for side in (1, -1):
            reach = np.minimum(most, (e - m if side > 0 else m - b) // 2)
            possible = np.flatnonzero((reach > 0) & ((e - m if side > 0 else m - b) >= 3))
            pair = m[possible] if side > 0 else m[possible] - 2
            own = np.searchsorted(order, keys[pair])
            last = np.searchsorted(order, keys[pair] + side * reach[possible], "right" if side > 0 else "left")
            count = last - own - 1 if side > 0 else own - last
            lowest = own + 1 if side > 0 else last
            which = np.repeat(np.arange(len(possible)), count)
            other = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + lowest[which]] % n
            gap = np.abs(other - pair[which])
            near = m[possible][which] - (side < 0)
            for depth in (1, 0.5, 0.25, 0.75):  # a few of the words that must be equal
                inner = (depth * (gap - 1)).astype(np.int64)
                same = words[near + side * inner] == words[near + side * (inner + gap)]
                which, gap, near = which[same], gap[same], near[same]
            tries.append((possible[which], gap, np.full(len(gap), side)))
        node, gap, side = (np.concatenate(x) for x in zip(*tries))
        ranked = np.lexsort((gap, node))
        found += _extended(words, part, b, m, e, node[ranked].tolist(), gap[ranked].tolist(), side[ranked].tolist(), min_words, min_repeats)
    return tuple(np.array(found, np.int64).reshape(-1, 4).T)


def _extended(words: np.ndarray, part: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray, nodes: list[int], gaps: list[int], sides: list[int],
              min_words: int, min_repeats: int) -> list[tuple[int, int, int, int]]:
    """Extend each tried period from the middle, shorter periods first."""
    back, n = words[::-1], len(words)
    found, current, known = [], -1, []
    for node, gap, side in zip(nodes, gaps, sides):
        if node != current:
            current, known = node, []
            low, mid, high = int(begin[node]), int(middle[node]), int(end[node])
        # Where a shorter period holds over both together, this one only repeats it.
        if any((stop - mid if side > 0 else mid - start) >= gap + period for start, stop, period in known):
            continue
        if side > 0:
            start = mid - _equal(back, n - mid, n - mid - gap, mid - low)
            stop = mid + gap + _equal(words, mid, mid + gap, high - mid - gap)
        else:
            start = mid - gap - _equal(back, n - mid, n - mid + gap, mid - gap - low)
            stop = mid + _equal(words, mid, mid - gap, high - mid)
        repeats = any((start, stop) == run[:2] for run in known)
        if start < mid < stop and stop - start >= max(min_words, min_repeats * gap) and not repeats:
            known.append((start, stop, gap))
            found.append((int(part[node]), start, stop - start, gap))
    return found


def _equal(words: np.ndarray, i: int, j: int, most: int) -> int:
    """How many words from ``i`` and from ``j`` on are equal, ``most`` at most."""
    done, step = 0, 32
    while done < most:
        step = min(2 * step, most - done)
        differ = words[i + done:i + done + step] != words[j + done:j + done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done += step
    return most


def _placed(grammar: Grammar, sizes: np.ndarray, node: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs at every place of the text: those of rules wherever a rule derives words."""
    n_rules, base = len(grammar.left), grammar.n_words
    own = node >= n_rules
    placed = [(start[own], length[own], period[own])]
    ranked = np.flatnonzero(~own)[np.argsort(node[~own], kind="stable")]
    first_run = np.searchsorted(node[ranked], np.arange(n_rules + 1))
    carries = np.append(np.zeros(base, dtype=bool), np.diff(first_run) > 0)  # symbols that derive some run
    for low, high in zip(grammar.rounds, grammar.rounds[1:]):
        carries[base + low:base + high] |= carries[grammar.left[low:high]] | carries[grammar.right[low:high]]
    held = carries[grammar.symbols]
    symbols, places = grammar.symbols[held], grammar.starts[held]
    for low in reversed(grammar.rounds[:-1]):
        now = symbols >= base + low
        rules, at = symbols[now] - base, places[now]
        count = first_run[rules + 1] - first_run[rules]
        which = np.repeat(np.arange(len(rules)), count)
        run = ranked[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first_run[rules[which]]]
        placed.append((at[which] + start[run] - grammar.first[rules[which]], length[run], period[run]))
        parts = np.concatenate([symbols[~now], grammar.left[rules], grammar.right[rules]])
        places = np.concatenate([places[~now], at, at + sizes[grammar.left[rules]]])
        held = carries[parts]
        symbols, places = parts[held], places[held]
    return tuple(np.concatenate(x) for x in zip(*placed))


def _merged(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """One run for all stretches of equal period that share a whole period, by start and period."""
    if not len(start):
        return start, length, period
    order = np.lexsort((start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    wide = int(end.max()) + 1
    furthest = np.maximum.accumulate(period * wide + end) - period * wide  # of the same period, up to here
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] > furthest[:-1] - period[1:]))
    first = np.flatnonzero(new)
    start, end, period = start[first], furthest[np.append(first[1:], len(new)) - 1], period[first]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]
