"""Stages of the corpus pipeline on documents made up for the test, ids repeated and null texts included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(make):
    rng = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("river", "bridge", "town", "road", "light", "stone", "garden") for b in ("", "s", "side", "way")]
    text = lambda: ". ".join(" ".join(rng.choice(words, 12)) for _ in range(6))
    return [text() for _ in range(60)], lambda rows: make([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows], SCHEMA)


def test_near_duplicates_lose_rows_not_ids(spark, docs):
    texts, table = docs
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100, texts[3]), (7, texts[3]), (5, texts[5]), (200, texts[9] + " end"), (201, None), (202, "")]
    kept = P.distinct_documents(spark, table(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id < 60) == [(i, t) for i, t in enumerate(texts)]
    assert {r.doc_id for r in kept if r.doc_id >= 60} <= {200, 201} and sum(not r.text for r in kept) == 1


def test_lines_stay_once_and_columns_are_kept(spark, docs):
    texts, table = docs
    rows = [(i, f"the same long line in all\n{t}") for i, t in enumerate(texts)]
    got = P.distinct_lines(spark, table(rows), "").orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], *texts[1:]] and all(r.n_chars == len(r.text) for r in got)


def test_quality_drops_bad_documents(spark, docs, make, scratch):
    texts, table = docs
    rows = [(i, texts[i % 60] if i % 2 else "$$ ".join(texts[i % 60].upper().split())) for i in range(600)]
    make([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = P.good_documents(spark, table(rows), scratch)
    assert kept.columns == table(rows).columns and kept.agg(F.avg((F.col("doc_id") % 2).cast("double"))).first()[0] > 0.95
    assert kept.where("doc_id % 2 = 1").count() > 290


def test_mixing_and_packing_take_what_is_left(spark, docs):
    texts, table = docs
    mixed = P.mixed_documents(spark, table(list(enumerate(texts))), "")
    assert mixed.columns == table([]).columns
    pieces = P.packed_documents(spark, mixed, "").collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in mixed.collect()}


def test_empty_tables_pass_through(spark, docs):
    empty = docs[1]([])
    for name, apply in P.STAGES[1:]:
        assert apply(spark, empty, "").count() == 0
