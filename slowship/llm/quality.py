"""Rule-based quality filter for documents.

The rules are a table of ratios with bounds (``RULES``).  It compiles into one
Spark projection over the whole text: lengths, symbols, stop words, repeated
lines and repeated word windows, all as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.sources.tables import table_path

#: White space that ends a word.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was with be by on not he his are at this have from or had an they which one you were all "
    "der die das und zu von mit den des sich auf für ist im dem nicht ein eine als auch es an er "
    "le la les et des en un une du dans que qui est pour pas par sur au plus ce il se de "
    "el los las del y que se una con por para como su al lo más es").split()
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class Rule(NamedTuple):
    """``low`` <= ``part`` / ``whole`` <= ``high``; a text without any ``whole`` passes."""

    part: str
    whole: str
    low: float
    high: float


#: Bounds that running prose of any of the four languages keeps.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.03, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The runs of characters other than ``BLANKS``."""
    spaced = F.translate(text, BLANKS, " " * len(BLANKS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.  Only texts
    with a repeated hash sort their windows to find the places.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(placed, lambda p: F.transform(
            F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))), lambda x: x["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(places), start, lambda s, i: F.struct(
            (s["n"] + i + size - F.greatest(s["end"], i)).cast("long").alias("n"), (i + size).alias("end")))["n"]

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (size - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, size)))
        return F.when(F.size(hashes) < size, F.lit(0).cast("long")).otherwise(let(
            windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    stop_words = set(STOP_WORDS)
    of_words = let(split_words(whole), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).cast("long").alias("n_stop_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"),
        F.length(F.translate(whole, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words"),
        m["w"]["n_stop_words"].alias("n_stop_words"),
        m["l"]["n_lines"].alias("n_lines")))


def base_failed(m: Column) -> Column:
    """Too short a text, or mostly repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def verdict(m: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where the counts ``m`` pass the base checks and every rule."""
    passed = ~base_failed(m)
    for rule in rules:
        passed = passed & m[rule.part].between(rule.low * m[rule.whole], rule.high * m[rule.whole])
    return passed


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, then the counts n_stop_words and n_lines.  A null or empty
    text has no words and is not kept.  Repeated rows are judged alike; other
    columns are ignored.
    """
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed(F.col("m")).alias("base_failed"), verdict(F.col("m"), rules).alias("kept"),
        "m.n_stop_words", "m.n_lines")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    return docs.where(let(measures(F.col("text")), lambda m: verdict(m, rules)))


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of the ``documents`` table under ``root``."""
    return judge_documents(spark.read.parquet(table_path(root, "documents")))
