"""Quality rules for text, compiled from a table of thresholds into Spark projections without user functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()


class Rule(NamedTuple):
    """A document fails a rule if its measure lies outside the limits; a null measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Measures are SQL expressions over the counts of ``text_counts``.
RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "try_divide(100 * n_repeat_words, n_words)", most=50),
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=15),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", least=0.04),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
)
#: The rules that every corpus shares, whatever else is asked for.
BASE_RULES = ("too_short", "repeated_words")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, lines and repetitions in ``text``.

    Three-word windows are compared by hash first: each hash is stored with its place in one number, so that one sort of
    numbers brings equal windows together. The place takes as many bits as the text needs. Only windows whose hash
    occurs again are then compared by their words, so the counts are exact however long the text is. Rows that repeat
    an id are counted each on their own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    windows = F.greatest(F.col("_n") - 2, F.lit(0))
    bits = F.length(F.bin(F.col("_n")))
    marked = F.transform(
        F.slice(F.sequence(F.lit(0), F.greatest(F.col("_n"), F.lit(1))), F.lit(1), windows),
        lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")
        ).bitwiseOR(i.cast("long")),
    )

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(other), F.col("_bits")) == 0, F.lit(False))

    def alike(x: Column, i: Column) -> Column:
        return same(x, F.get("_windows", i - 1)) | same(x, F.get("_windows", i + 1))

    def spelled(x: Column) -> Column:
        place = x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1).cast("int")
        return F.struct(F.array_join(F.slice("_words", place + 1, F.lit(3)), " ").alias("words"), place.alias("place"))

    def repeated(x: Column, i: Column) -> Column:
        return (x["words"] == F.get("_alike", i - 1)["words"]) | (x["words"] == F.get("_alike", i + 1)["words"])

    covered = F.transform("_repeated", lambda x: F.sequence(x["place"], x["place"] + 2))
    return (
        docs.withColumn("_words", F.filter(F.split(whole, SPACE), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))))
        .withColumn("_n", F.size("_words"))
        .withColumn("_bits", bits)
        .withColumn("_windows", F.sort_array(marked))
        .withColumn("_alike", F.sort_array(F.transform(F.filter("_windows", alike), spelled)))
        .withColumn("_repeated", F.filter("_alike", repeated))
        .withColumns(
            {
                "n_words": F.col("_n").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.size(F.array_distinct(F.flatten(covered))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).cast("long"),
            }
        )
        .drop("_words", "_lines", "_n", "_bits", "_windows", "_alike", "_repeated")
    )


def failures(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a row of counts fails, in the order of the table.

    The row number, never negative, keeps later filters above the counts: moved below them, a filter would repeat their
    expressions so often that planning doesn't end.
    """
    broken = []
    for rule in rules:
        measure, outside = F.expr(rule.measure), F.lit(False)
        if rule.least is not None:
            outside = outside | (measure < rule.least)
        if rule.most is not None:
            outside = outside | (measure > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.when(F.monotonically_increasing_id() >= 0, F.array_compact(F.array(*broken)))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its counts, the rules it failed and whether it stays.

    Null and empty texts have no words and fail the shortest length. Other columns of ``docs`` are ignored.
    """
    counts = text_counts(docs.select("doc_id", "text")).drop("text").withColumn("failed", failures(rules))
    return counts.withColumns(
        {
            "base_failed": F.arrays_overlap("failed", F.array(*map(F.lit, BASE_RULES))),
            "kept": F.size("failed") == 0,
        }
    )


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that fail no rule, with all their columns, whatever those are named."""
    counts = text_counts(docs.select(F.struct("*").alias("_row"), "text"))
    return counts.select("_row", failures(rules).alias("_failed")).where(F.size("_failed") == 0).select("_row.*")
