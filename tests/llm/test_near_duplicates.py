"""Near-duplicate search and fingerprints against brute force, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from portico.llm.components import connected_components
from portico.llm.simhash import near_texts, simhash
from portico.llm.vectors import near_vectors
from portico.llm.weighted import document_signatures, likeness


def groups(nodes, linked):
    low = {n: n for n in nodes}
    while True:
        new = {n: min([low[n], *(low[m] for m in nodes if m != n and linked(n, m))]) for n in nodes}
        if new == low:
            return low
        low = new


def test_components_of_a_path_and_a_star(make):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(make(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_vectors_match_all_pairs_and_odd_ones_stay_alone(make):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + rng.standard_normal(16) * 0.22).tolist(), "x") for i in range(150)]
    rows += [(200, rows[0][1], "x"), (201, None, "x"), (202, [0.0] * 16, "x"), (203, [float("nan")] * 16, "x"), (204, [None] * 16, "x"), (205, [1.0], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(make(rows, "vec_id long, embedding array<double>, bucket string")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i <= 200}
    linked = lambda a, b: unit[a] @ unit[b] >= 0.95
    low = groups(list(unit), linked)
    expected = {i: (sum(linked(i, j) for j in unit if j != i), low[i], low[i] == i) for i in unit} | {i: (0, i, True) for i in range(201, 206)}
    assert got == expected and sum(n for n, _, _ in got.values()) > 100


def test_large_buckets_are_compared_in_blocks(make):
    rows = [(i, [1.0, i * 1e-4]) for i in range(2500)]
    got = near_vectors(make(rows, "vec_id long, embedding array<double>")).agg(F.min("n_links"), F.max("n_links"), F.max("component_id"), F.count("*")).first()
    assert tuple(got) == (2499, 2499, 0, 2500)


def test_simhash_links_close_fingerprints(make):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(40):
        words = [f"w{x}" for x in rng.integers(0, 500, 60)]
        texts += [" ".join(words), " ".join(words[:-1] + ["changed"]), " ".join(words[:30] + ["other"] + words[30:]).upper()]
    texts += ["", None, " \n\t", "two words"]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_texts(make(rows, "doc_id long, text string")).collect()}
    prints = simhash([(t or "").encode() for t in texts], 4).view(np.uint64)
    low = groups(range(len(texts)), lambda a, b: np.bitwise_count(prints[a] ^ prints[b]) <= 4)
    assert got == {i: (f"{int(prints[i]):016x}", low[i]) for i in range(len(texts))}
    assert len(set(low.values())) < len(texts) - 10


def test_empty_tables_give_empty_results(make):
    assert near_vectors(make([], "vec_id long, embedding array<double>")).count() == 0
    assert near_texts(make([], "doc_id long, text string")).count() == 0


def test_long_texts_have_a_sample_at_every_position(make):
    """Lists of 300,000 different ids, made up for the test; the third shares half of its ids with the first."""
    ids = lambda name, n: [f"{name}{i}" for i in range(n)]
    texts = [ids("a", 300_000), ids("b", 300_000), ids("a", 150_000) + ids("c", 150_000)]
    signed = document_signatures(make([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    first, second, third = (r.signature for r in signed)
    agree = lambda x, y: sum(a == b for a, b in zip(x, y)) / 64
    assert None not in first + second + third and agree(first, second) < 0.1 and 0.1 < agree(first, third) < 0.6


def test_signatures_estimate_weighted_jaccard(make):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        words = [f"w{x}" for x in rng.zipf(1.5, 200) % 1000]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[50:] + [f"n{i}x{j}" for j in range(50)]))]
    signed = document_signatures(make(rows + [(500, ""), (501, None), (502, " \n")], "doc_id long, text string")).cache()
    other = signed.select((F.col("doc_id") - 1).alias("doc_id"), F.col("signature").alias("other"))
    near = {r.doc_id: r.near for r in signed.join(other, "doc_id").select("doc_id", likeness(F.col("signature"), F.col("other")).alias("near")).collect()}
    assert near[500] == near[501] == 1.0
    assert abs(np.mean([near[2 * i] for i in range(60)]) - 150 / 250) < 0.03
    assert np.mean([near[2 * i + 1] for i in range(59)]) < 0.6


def test_rows_of_one_id_count_as_one_text(make):
    rows = [(1, "a b c " * 40), (1, "a b c " * 40), (2, "a b c " * 80), (None, "x")]
    signed = document_signatures(make(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in signed} == {1, 2} and len({tuple(r.signature) for r in signed}) == 1
