"""Corpus operators against plain Python, on rows made up for the tests."""

import os
import textwrap
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portico.llm.archives import read_archives, stored_members, write_archives
from portico.llm.lines import without_repeated_lines
from portico.llm.mixing import mix, sample
from portico.llm.packing import first_fit_decreasing, pack, token_pieces
from portico.llm.quality import fit_quality
from portico.llm.token_files import token_counts
from portico.llm.tokens import TokenEncoder, default_tokenizer
from portico.session import new_warehouse


def test_lines_stay_only_in_the_smallest_id(make):
    common = "A line that many texts share"
    rows = [(i, f"{common}\nown line number {i}\nshort\n{common.upper()}  \n", 0) for i in range(300, 0, -1)] + [(400, None, 1), (401, "", 1), (None, common, 1)]
    got = {r.row.doc_id: (r.row.text, r.n_lines, r.n_dropped, r.row.keep) for r in without_repeated_lines(make(rows, "doc_id long, text string, keep int")).collect()}
    assert got[1] == (rows[299][1], 5, 0, 0)
    assert all(got[i] == (f"own line number {i}\nshort\n", 5, 2, 0) for i in range(2, 301))
    assert got[400] == (None, 1, 0, 1) and got[401] == ("", 1, 0, 1) and got[None] == (common, 1, 0, 1)


def test_archives_return_what_was_written(spark, make):
    rows = [(3, "http://a/\n1", "same"), (1, None, "same"), (2, "u", "é" * 5000), (4, "v", None), (5, "v", "")]
    paths = write_archives(make(rows, "page_id long, url string, html string"), new_warehouse(spark, "test"))
    got = {r.record_id: (r.record_type, r.url, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in read_archives(paths).collect()}
    assert got == {1: ("response", None, None, 4, b"same"), 3: ("revisit", "http://a/\n1", 1, 4, None), 2: ("response", "u", None, 10000, ("é" * 5000).encode()),
                   4: ("response", "v", None, 0, b""), 5: ("revisit", "v", 4, 0, None)}


def test_directory_of_a_large_package(scratch):
    path = os.path.join(scratch, "many.zip")
    with zipfile.ZipFile(path, "w") as package:  # over 65,535 members need ZIP64 fields
        for i in range(66_000):
            package.writestr(f"m{i}", b"%d" % i)
    with pa.OSFile(path) as file:
        members = stored_members(file)
        start, length = members["m65999"]
        file.seek(start)
        assert len(members) == 66_000 and file.read(length) == b"65999"


@pytest.mark.parametrize("text", ["", " ", "a  b", "It's here.\n\n New  line ", "naïve café 12,5 €", "日本語 text <|endoftext|> end", "tab\t x  y", "a b \n"])
def test_token_ids_equal_the_tokenizers(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    assert np.frombuffer(TokenEncoder(default_tokenizer()).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["end <|endoftext|> next", "<|endoftext|>", "no mark  here"])
def test_marks_in_texts_give_the_tokenizers_ids(text):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids
    own = TokenEncoder(default_tokenizer())
    assert np.frombuffer(own.encode_marked(text), "<u4").tolist() == ids
    assert ("<|" in text) == (own.encode(text) != own.encode_marked(text))


def test_first_fit_decreasing_matches_a_linear_search():
    lengths = np.random.default_rng(2).integers(1, 101, 400)
    rooms, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(rooms) if room >= lengths[i]), len(rooms))
        rooms += [100] * (at == len(rooms))
        expected[i] = (at, 100 - rooms[at])
        rooms[at] -= lengths[i]
    bins, offsets = first_fit_decreasing(lengths, 100)
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins, offsets))} == expected


def test_packing_places_every_token_once(make):
    pieces = pack(token_pieces(make([(i, "word " * (i * 37 % 900)) for i in range(60)] + [(99, None)], "doc_id long, text string"), default_tokenizer(), max_tokens=256), 256, 50).collect()
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    by_sequence = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256


def test_token_files_are_counted_across_blocks(make, scratch):
    files = {"a": [5, 5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0], "b": [1, 2, 3, 0, 4], "c": [], "d": [9] * 11}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(scratch, name))
    got = token_counts(make([(os.path.join(scratch, n),) for n in files], "path string"), 0, block_tokens=3)
    rows = sorted((os.path.basename(r.path), r.ordinal, r.start, r.n_tokens) for r in got.collect())
    assert rows == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 7), ("b", 0, 0, 3), ("b", 1, 4, 1), ("d", 0, 0, 11)]


def test_mixing_moves_shares_towards_small_sources(make):
    rows = [(i, "word " * 50, "big" if i % 10 else "small", None, "x") for i in range(4000)]
    mixed = mix(make(rows, "doc_id long, text string, source string, lang string, tokens string"), power=0.5, keep=0.4)
    share = mixed.where("sampled").agg(F.avg((F.col("row.source") == "small").cast("int"))).first()[0]
    kept = mixed.agg(F.avg(F.col("sampled").cast("int")), F.count("*")).first()
    assert abs(share - 0.25) < 0.04 and abs(kept[0] - 0.4) < 0.04 and kept[1] == 4000


def test_mixing_meets_targets_of_skewed_sources(make):
    rows = [(i, "word " * 50, f"small{i % 3}" if i < 900 else "hot") for i in range(30_000)]
    docs = make(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    held = {r.source: r["count"] for r in sample(mix(docs, power=0.5)).groupBy("source").count().collect()}
    wanted = {s: n ** 0.5 for s, n in {"hot": 29_100, "small0": 300, "small1": 300, "small2": 300}.items()}
    assert abs(sum(held.values()) / 30_000 - 0.75) < 0.02
    assert all(abs(held[s] / sum(held.values()) * sum(wanted.values()) / n - 1) < 0.05 for s, n in wanted.items())


def test_mixing_to_chosen_weights(make):
    docs = make([(i, "word " * 50, "a" if i % 10 else "b", "en") for i in range(8000)], "doc_id long, text string, source string, lang string")
    targets = {"source": make([("a", 3.0), ("b", 1.0)], "source string, share double")}
    share = sample(mix(docs, targets=targets)).agg(F.avg((F.col("source") == "b").cast("int"))).first()[0]
    assert abs(share - 0.25) < 0.02


def test_quality_separates_held_out_texts(make):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}ing" for a in ("walk", "read", "sing", "talk", "build") for b in ("", "er", "s", "al")]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(words, 80))
        rows.append((i, text if i % 2 else "$$ ".join(text.upper().split()), i % 2))
    table = make(rows, "doc_id long, text string, quality int")
    model = fit_quality(table, table.where("doc_id < 400"))
    right = table.where("doc_id >= 400").select(((model.score(F.col("text")) > 0.5).cast("int") == F.col("quality")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    assert fit_quality(table, table.limit(0)).score(F.lit("")) is not None
