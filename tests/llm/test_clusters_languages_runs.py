"""Clusters, languages and repeating passages against plain Python, on rows made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from portico.llm.centroids import Centroids, cluster
from portico.llm.languages import fit_languages
from portico.llm.periodic import find_runs, periodic_runs, repetition_report


@pytest.mark.parametrize("n, dims, spread", [(7, 3, 5), (40, 2, 3), (1, 4, 9), (120, 5, 50)])
def test_nearest_centroids_match_all_distances(n, dims, spread):
    rng = np.random.default_rng(n)
    points, vectors = rng.integers(-spread, spread, (n, dims)), rng.integers(-2 * spread, 2 * spread, (400, dims))
    distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
    number, distance = Centroids(points).nearest(vectors)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_match_plain_rounds(make):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(i % 3, 0.3, 8).tolist(), 7) for i in range(200)] + [(5, rng.normal(0, 1, 8).tolist(), 7)]
    odd = [(300, None, 7), (301, [1.0] * 7, 7), (302, [float("nan")] * 8, 7), (303, [None] * 8, 7), (304, [float("inf")] * 8, 7)]
    found, points = cluster(make(rows + odd, "vec_id long, embedding array<double>, cluster int"), seeds=6, rounds=3, dims=8, order=F.col("vec_id"))
    whole = np.array([np.floor(256 * np.array(v)) for _, v, _ in rows]).astype(int)
    seeds = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:6]
    expected = whole[seeds]
    for step in range(4):
        distance = ((whole[:, None] - expected) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if step < 3:
            expected = np.array([whole[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else expected[k] for k in range(6)])
    assert (points == expected).all()
    assert sorted(map(tuple, found.collect())) == sorted((r[0], k, d) for r, k, d in zip(rows, own.tolist(), distance.min(axis=1).tolist()))


def test_clusters_of_few_or_no_vectors(make):
    schema = "vec_id long, embedding array<float>"
    found, points = cluster(make([(1, [0.5, 1e300]), (2, [0.5, -1e300])], "vec_id long, embedding array<double>"), dims=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(points) == 2
    assert cluster(make([], schema))[0].count() == 0 and cluster(make([(1, None)], schema))[0].count() == 0


SENTENCES = {"en": "the river and the old bridge of the town", "es": "el puente viejo y el río de la ciudad", "de": "der Fluss und die alte Brücke der Stadt"}


def test_languages_of_unseen_texts(make):
    rng = np.random.default_rng(1)
    text = lambda lang: " ".join(rng.permutation(SENTENCES[lang].split()))
    model = fit_languages(make([(i, text(lang), lang) for i, lang in enumerate(list(SENTENCES) * 40)] + [(900, "noise", None), (901, None, "en"), (902, text("en"), "en")], "doc_id long, text string, lang string"))
    asked = {"The OLD towns": "en", "Flüsse, Städte, Brücken!": "de", "ciudades viejas": "es", "": "und", "12 + 3 = 15 ²": "und", None: "und", "日本": "en", "die " * 5000: "de", "Brücke": "de"}
    rows = make([(i, t) for i, t in enumerate(asked)], "doc_id long, text string").select("text", model.predict(F.col("text")).alias("p")).collect()
    assert {r.text: r.p.lang_pred for r in rows} == asked
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_languages_without_anything_to_learn_from(make):
    docs = make([(1, "some text", None)], "doc_id long, text string, lang string")
    assert docs.select(fit_languages(docs).predict(F.col("text")).alias("p")).first().p.asDict() == {"lang_pred": "und", "score": 0.0}
    blank = make([(1, "", "en")], docs.schema)
    assert docs.select(fit_languages(blank).predict(F.col("text")).alias("p")).first().p.lang_pred == "en"


def plain_runs(words, least=6, repeats=4):
    found = []
    for gap in range(1, len(words) // repeats + 1):
        start = 0
        while start + gap < len(words):
            end = start
            while end + gap < len(words) and words[end] == words[end + gap]:
                end += 1
            length = end + gap - start
            smaller = any(all(words[i] == words[i + d] for i in range(start, end + gap - d)) for d in range(1, gap))
            if end > start and length >= max(least, repeats * gap) and not smaller:
                found.append((start, length, gap))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(400):
        texts = []
        for n in rng.integers(0, 60, rng.integers(1, 6)):
            text, start = rng.integers(0, rng.integers(1, 5), n), rng.integers(0, n + 1)
            if rng.random() < 0.6 and start < n:
                text[start:] = np.resize(text[start:start + rng.integers(1, n // 3 + 2)], n - start)
            texts.append(text)
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        expected = [(s + at, length, gap) for t, at in zip(texts, offsets.tolist()) for s, length, gap in plain_runs(t.tolist())]
        got = find_runs(np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), 5)
        assert list(zip(*(x.tolist() for x in got))) == expected


def test_long_runs_are_found_in_one_piece():
    words = np.append(np.tile(np.arange(1000), 100), np.zeros(100_000, int))
    got = find_runs(words, np.zeros(len(words), int), 1000)
    assert [x.tolist() for x in got] == [[0, 100_000], [100_001, 100_000], [1000, 1]]


def test_texts_lose_their_repeats(make):
    texts = ["one two one two one two one two one end", " \tgo  go\ngo go go go\x0b", "no repeats here", "", None, "go go " * 6]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a " * 9, 2), (0, texts[0], 1)]
    found = periodic_runs(make(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == len(rows)
    for row, (key, text, _) in zip(sorted(found, key=lambda r: str(r.doc_id)), sorted(rows, key=lambda r: str(r[0]))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for s, length, gap in runs for i in range(s + gap, s + length)}
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone))


def test_report_names_the_run_that_repeats_most(make):
    text = "a b a b a b a b a b . c c c c c c . d d d d d d"
    got = repetition_report(make([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(got[0])[:6] == (1, 3, 11, 6, 1, 6000) and tuple(got[1])[:6] == (2, 0, None, None, None, None)
