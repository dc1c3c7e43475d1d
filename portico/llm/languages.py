"""Language of a text from its words, and from shorter and shorter letter groups of unknown ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from portico.llm.frames import stage

UNKNOWN = "und"
LONGEST = 5
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and letter groups in each language.

    Rows of ``scores`` belong to ``terms``: first words as they are, then letter groups with
    their length in front.  ``shares`` are the languages' shares of the learned documents.
    """

    languages: tuple[str, ...]
    shares: np.ndarray
    terms: pa.Array
    scores: np.ndarray

    @cached_property
    def _letter_groups(self) -> dict[str, int]:
        return {term: i for i, term in enumerate(self.terms.to_pylist()) if term[0].isdigit()}

    def predict(self, text: Column) -> Column:
        """``lang_pred`` and ``score`` of a whole text.

        The score is the probability of the predicted language, with the words' evidence
        divided by the square root of their number, as words of a text are no independent
        draws.  Text without any letter, or null, is ``und`` with score 0, and so is every
        text if no language was learned.  Between equals the language with more documents
        wins.
        """

        def scored(texts: pa.Array) -> pa.Array:
            parts = [self._scored(part) for part in _slices(texts)]
            names, scores = (pa.concat_arrays(x) for x in zip(*parts)) if parts else (pa.array([], pa.string()), pa.array([], pa.float64()))
            return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

        return F.arrow_udf(scored, "struct<lang_pred:string,score:double>")(text)

    def _scored(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        owners, words = words_of(texts)
        counts = np.bincount(owners, minlength=len(texts))
        if not self.languages:
            return pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))
        rows, index = self._word_scores(words.dictionary), words.indices.to_numpy()
        sums = np.stack([np.bincount(owners, rows[index, i], len(texts)) for i in range(len(self.languages))], axis=1)
        evidence = sums / np.sqrt(np.maximum(counts, 1))[:, None] + np.log(self.shares)
        best = evidence.argmax(axis=1)
        score = 1 / np.exp(evidence - evidence.max(axis=1)[:, None]).sum(axis=1)
        names = pa.array(self.languages).take(pa.array(best))
        return pc.if_else(pa.array(counts > 0), names, UNKNOWN), pa.array(np.where(counts > 0, score, 0.0))

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Scores of different words; an unknown one takes the mean of its longest letter groups that are known."""
        at = pc.index_in(words, self.terms)
        rows = np.zeros((len(words), len(self.languages)))
        rows[at.is_valid().to_numpy(zero_copy_only=False)] = self.scores[at.drop_null().to_numpy()]
        known = self._letter_groups
        for i in np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False)):
            word = f" {words[int(i)].as_py()} "
            for size in range(LONGEST, 0, -1):
                found = [k for j in range(len(word) - size + 1) if (k := known.get(f"{size}{word[j:j + size]}")) is not None]
                if found:
                    rows[i] = self.scores[found].mean(axis=0)
                    break
        return rows


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield texts.slice(at, until - at)
        at = until


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-case words (letters and their accents) of all texts, with the text each belongs to."""
    plain = pc.utf8_lower(pc.utf8_normalize(pc.fill_null(texts, ""), form="NFC"))
    split = pc.split_pattern_regex(plain, r"[^\p{L}\p{M}]+")
    owners, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    real = pc.match_substring_regex(words, r"\p{L}")
    return owners[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 10_000,
                  max_languages: int = 100, table_words: int = 100_000, table_groups: int = 100_000) -> LanguageModel:
    """Learn from documents whose language is known; rows without one are left out.

    About ``sample_docs`` documents of each language are read (all if it has fewer), of the
    ``max_languages`` languages with the most documents.  The model holds the most frequent
    words and letter groups, shared out evenly over the languages: ``table_words`` and
    ``table_groups`` at most, so its size does not grow with the corpus.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages, sizes = tuple(r.lang for r in counts), np.array([r["count"] for r in counts], dtype=float)
    if not languages:
        return LanguageModel((), sizes, pa.array([], pa.string()), np.empty((0, 0), np.float32))
    spark = docs.sparkSession
    rates = spark.createDataFrame([(name, min(1.0, sample_docs / n)) for name, n in zip(languages, sizes.tolist())], "lang string, rate double")
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.join(F.broadcast(rates), "lang").where(draw < F.col("rate")).select("lang", "text")  # max_languages rows

    words = stage(chosen.mapInArrow(_counted, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n")), "language-words")
    letters = f"explode(flatten(transform(sequence(1, least({LONGEST}, length(term) + 2)), s -> transform(sequence(1, length(term) + 3 - s), i -> s || substr(' ' || term || ' ', i, s)))))"
    groups = words.select("lang", F.expr(letters).alias("term"), "n").where("term <> '1 '").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    terms = stage(words.withColumn("size", F.lit("0")).union(groups.withColumn("size", F.left("term", F.lit(1)))), "language-terms")
    most = F.when(F.col("size") == "0", table_words // len(languages)).otherwise(table_groups // len(languages) // LONGEST)
    ranked = terms.withColumn("frequent", F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term")) <= most)
    kept = ranked.groupBy("size", "term").agg(F.bool_or("frequent").alias("frequent"), F.collect_list(F.struct("lang", "n")).alias("counts")).where("frequent")
    totals = {(r.lang, r.size): r.n for r in terms.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    return _tabulated(languages, sizes / sizes.sum(), totals, kept.select("size", "term", "counts").collect())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each language in every slice of texts."""
    for batch in batches:
        at = 0
        for texts in _slices(batch.column("text")):
            langs = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            at += len(texts)
            owners, words = words_of(texts)
            cells, n = np.unique(langs.indices.to_numpy()[owners].astype(np.int64) << 32 | words.indices.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(cells >> 32)), words.dictionary.take(pa.array(cells & 0xFFFFFFFF)), pa.array(n)], ["lang", "term", "n"])


def _tabulated(languages: tuple[str, ...], shares: np.ndarray, totals: dict[tuple[str, str], int], rows: list[Row]) -> LanguageModel:
    """Log frequencies; half a count stands for terms that a language's texts do not hold."""
    column = {name: i for i, name in enumerate(languages)}
    counts = np.full((len(rows), len(languages)), 0.5, np.float32)
    for i, row in enumerate(rows):
        for name, n in row.counts:
            counts[i, column[name]] = n
    whole = {str(size): np.log([totals.get((name, str(size)), 0) + 1.0 for name in languages]) for size in range(LONGEST + 1)}
    scores = np.log(counts) - np.array([whole[row.size] for row in rows], np.float32).reshape(counts.shape)
    return LanguageModel(languages, shares, pa.array([row.term for row in rows], pa.string()), scores)


def held_out(id_col: str) -> Column:
    """One row in four, by its id: kept from training so that predictions can be judged on it."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
