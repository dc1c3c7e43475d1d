"""Document fingerprints whose agreement estimates generalised Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import stage

WORD_BREAK = r"[\x20\x09-\x0D]+"
POSITIONS = 64
STATES = 8192
LEVELS = 24
REACH = 10.0  # of independent draws, a share of exp(-REACH) leaves a position without a sample at first


def document_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signature of each whole text: the id and ``signature``, as in ``signatures``."""
    return signatures(docs.select(id_col, text_col).repartition(id_col), id_col, [text_col]).withColumnRenamed(f"{text_col}_signature", "signature")


def signatures(texts: DataFrame, id_col: str, text_cols: list[str], carry: Sequence[Column] = (),
               again: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Consistent weighted samples of the word counts of each text.

    Two signatures agree at a position with probability sum(min) / sum(max) over the words'
    counts.  Each word draws r and c from Gamma(2, 1) and b from [0, 1) per position; with
    t = floor(ln(count) / r + b) its rank is ln(c) - r * (t - b + 1), and the word of the
    lowest rank is the sample.  The draws come from a table of fixed size, by the word's
    hash.

    A rank is at least ln(c) - r - ln(count), and the lowest of n words almost surely lies
    under ln(REACH / n), so each word is tried only at the positions it can win: those
    come first in its row of the table.  Words that share a row do not draw independently,
    so long texts of many words leave positions open; there, all words are tried.

    Returns the id, ``carry`` (columns computed from ``texts``) and, for each text column, a
    column named after it with ``_signature`` (an array of ints, a hash of each sample).  A
    text without words, or null, has an empty word as its only one, so all such texts agree.
    Rows that share an id count as one text and get equal signatures; rows without an id are
    left out.

    ``texts`` should be partitioned by the id: words are then counted where they are, and no
    word is shuffled.  It is read once, and once more for the few texts with open positions;
    ``again`` may give the texts of a frame of ids (``id_col``) in a cheaper way.
    """
    names = [f"{name}_signature" for name in text_cols]

    def arrays(found: DataFrame) -> DataFrame:
        """Samples as an array for each text, null where a position is open."""
        rows = [F.transform(F.sequence(F.lit(w * POSITIONS), F.lit((w + 1) * POSITIONS - 1)), lambda p: F.col("samples")[p]).alias(name) for w, name in enumerate(names)]
        return found.select(id_col, *rows)

    signed = arrays(_likely_samples(texts, id_col, text_cols))
    if carry:
        signed = signed.join(texts.select(F.col(id_col), *carry), id_col)
    signed = stage(signed, "likely-samples")
    is_open = F.expr(" or ".join(f"exists({name}, x -> x is null)" for name in names))
    # A bit for each position of each text that is still open.
    bits = [F.expr(f"aggregate(sequence(0, {POSITIONS - 1}), 0L, (held, p) -> if({name}[p] is null, held | shiftleft(1L, p), held))") for name in names]
    lacking = stage(signed.where(is_open).select(id_col, F.array(*bits).alias("open")).distinct(), "open-positions")
    again = again or (lambda ids: texts.join(ids, id_col, "left_semi"))
    more = arrays(_open_samples(again(lacking.select(id_col)).select(id_col, *text_cols).join(lacking, id_col), id_col, text_cols))
    more = more.select(id_col, *(F.col(name).alias(f"more_{name}") for name in names))
    filled = [F.zip_with(name, f"more_{name}", lambda x, y: F.coalesce(x, y)).alias(name) for name in names]
    # Only the few texts with open positions are joined.
    rest = signed.where(is_open).join(more, id_col).select(*(c for c in signed.columns if c not in names), *filled)
    return signed.where(~is_open).unionByName(rest)


# The word's rank in the high bits, some of its hash in the low ones.
SAMPLE = f"shiftleft(cast(rank * {float(1 << 36)}D as bigint), 20) | low"


def _by_position(tried: DataFrame, id_col: str) -> DataFrame:
    """The lowest sample of each position, as a map for each id; positions of later texts follow those of earlier ones."""
    samples = tried.groupBy(id_col, F.expr(f"which * {POSITIONS} + position[i]").alias("position")).agg(F.hash(F.min(F.expr(SAMPLE))).alias("sample"))
    return samples.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("position", "sample"))).alias("samples"))


def _words(texts: DataFrame, id_col: str, text_cols: list[str], *columns: str) -> DataFrame:
    """A row with ``words`` for each text, numbered by ``which``."""
    split = lambda c: F.split(F.btrim(F.coalesce(F.col(c), F.lit("")), F.lit(" \t\n\v\f\r")), WORD_BREAK)
    rows = texts.where(F.col(id_col).isNotNull())
    return rows.select(id_col, *columns, F.posexplode(F.array(*(split(c) for c in text_cols))).alias("which", "words"))


def _open_samples(texts: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """Samples of the positions in ``open``, from all words of each text."""
    rows = _words(texts, id_col, text_cols, "open").withColumn("open", F.col("open")[F.col("which")]).where("open <> 0")
    words = rows.select(id_col, "which", "open", F.explode("words").alias("word"))
    words = words.groupBy(id_col, "which", F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("count"), F.max("open").alias("open"))
    # Words of one row and count have equal ranks, so the lowest hash stands for them.
    words = words.groupBy(id_col, "which", F.pmod("word", F.lit(STATES)).alias("state"), F.ln("count").alias("weight")).agg(
        F.min(F.shiftrightunsigned("word", 44)).alias("low"), F.max("open").alias("open"))
    drawn = words.join(F.broadcast(_states(texts.sparkSession)), "state")  # STATES rows, whatever the corpus
    tried = drawn.withColumn("i", F.explode(F.expr(f"filter(sequence(0, {POSITIONS - 1}), i -> getbit(open, position[i]) = 1)")))
    return _by_position(tried.withColumn("rank", F.expr("base[i] - r[i] * floor(weight / r[i] + b[i])")), id_col)


def _likely_samples(texts: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """Samples of the positions at which some word's rank is within reach."""
    words = _words(texts, id_col, text_cols)
    words = words.select(id_col, "which", F.size("words").alias("total"), F.explode("words").alias("word"))
    words = words.groupBy(id_col, "which", F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("count"), F.max("total").alias("total"))
    # Of rows that share an id, the total is that of the longest: words are then tried at more positions than need be.
    level = F.least(F.greatest(F.floor(F.log2(F.col("total") / F.col("count"))), F.lit(0)), F.lit(LEVELS)).cast("int")
    words = words.select(id_col, "which", "word", F.pmod("word", F.lit(STATES)).alias("state"), F.ln("count").alias("weight"),
                         F.log(F.lit(REACH) / F.col("total")).alias("reach"), level.alias("level"))
    drawn = words.join(F.broadcast(_states(texts.sparkSession)), "state")  # STATES rows, whatever the corpus
    tried = drawn.where("within[level] > 0").withColumn("i", F.explode(F.expr("sequence(0, within[level] - 1)")))
    tried = tried.withColumn("rank", F.expr("base[i] - r[i] * floor(weight / r[i] + b[i])")).where("rank <= reach")
    return _by_position(tried.withColumn("low", F.shiftrightunsigned("word", 44)), id_col)


def _states(spark: SparkSession) -> DataFrame:
    """The draws of every state, sorted by the lowest rank they allow.

    ``within[level]`` counts the positions that a word can win whose share of its text is
    between one in 2 ** level and half as much.
    """
    uniform = lambda n: f"((shiftrightunsigned(xxhash64(state, p, {n}), 11) + 0.5D) / {float(1 << 53)}D)"
    draws = spark.range(STATES).withColumnRenamed("id", "state").select("state", F.explode(F.sequence(F.lit(0), F.lit(POSITIONS - 1))).alias("p"))
    draws = draws.select("state", "p", F.expr(f"-ln({uniform(1)} * {uniform(2)})").alias("r"), F.expr(uniform(3)).alias("b"),
                         F.expr(f"ln(-ln({uniform(4)} * {uniform(5)}))").alias("log_c"))
    row = F.struct((F.col("log_c") - F.col("r")).alias("least"), "p", "r", "b", F.expr("log_c + r * (b - 1)").alias("base"))
    table = draws.groupBy("state").agg(F.array_sort(F.collect_list(row)).alias("d"))
    within = f"transform(sequence(0, {LEVELS}), l -> size(filter(d, x -> x.least <= ln({REACH}) - l * ln(2))))"
    return table.select("state", F.expr("d.p").alias("position"), F.expr("d.r").alias("r"), F.expr("d.b").alias("b"), F.expr("d.base").alias("base"), F.expr(within).alias("within"))


def fingerprint(signature: Column) -> Column:
    """A signature as text, four hex digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFF))), 4, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of positions at which two signatures agree."""
    same = F.aggregate(F.zip_with(left, right, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(left)
