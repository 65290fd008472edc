"""Quality rules as a ledger of failure bits, with policies applied afterwards.

``ledger`` reads every text once and stores its measurements and one bit for
each rule that it fails.  A policy is a set of rules; applying another version
of it, or asking what each rule removes that no other does, reads only the
stored bits.  Everything is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Insults that mark abusive text; whole words in any letter case.
ABUSIVE_WORDS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
                 "trash", "worthless")

#: A rule's place is its bit. Each condition reads the measurements below.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_word_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "many_repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "abusive_words": "n_abusive > 0",
    "shouting": "2 * n_capitals > word_chars",
}

BASE_RULES = ("too_few_words", "repeated_word_windows")

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "2024-1": BASE_RULES,
    "2024-2": tuple(RULES),
}
CURRENT_POLICY = "2024-2"

_BLANK = r"[\x20\x09-\x0D]"


def _windows() -> Column:
    """Each 3-word window's hash with its position in the low bits, sorted.

    ``high`` has ones above the bits that a position in the text needs.
    """
    first = F.slice("words", F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int"))
    return F.sort_array(F.transform(first, lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.col("high"))
        .bitwiseOR(i.cast("long"))))


def _repeated() -> Column:
    """Positions of the windows that the text has more than once, in text order."""
    def twin(x: Column, i: Column) -> Column:
        same = [F.coalesce(x.bitwiseXOR(F.get("windows", j)).bitwiseAND(F.col("high")) == 0,
                           F.lit(False)) for j in (i - 1, i + 1)]
        return same[0] | same[1]
    return F.sort_array(F.transform(F.filter("windows", twin), lambda x: x.bitwiseAND(
        F.bitwise_not("high"))))


def _covered() -> Column:
    """Number of words in those windows; overlaps count once."""
    return F.aggregate(
        "repeated", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(
            (at + 3).alias("end"),
            (seen["n"] + 3 - F.greatest(seen["end"] - at, F.lit(0))).alias("n")),
        lambda seen: seen["n"])


def ledger(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs (doc_id, text)``: its id, measurements and ``failed_rules``.

    Columns named in ``carried`` come along; their names must not be a measurement's.
    A null text measures as an empty one.  Repeated rows and null ids are
    measured like any other row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    split = docs.select("doc_id", text.alias("text"), *carried).withColumn(
        "words", F.array_remove(F.split("text", _BLANK + "+"), "")).withColumn(
        "n_words", F.size("words").cast("long")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(
            line, F.lit(" \t\n\x0b\x0c\r")) != "")).withColumn(
        "high", F.expr("shiftleft(-1L, length(bin(n_words)))"))
    windows = split.withColumn("windows", _windows())
    measured = windows.withColumn("repeated", _repeated()).select(
        "doc_id", *carried, "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered().alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        count("[A-Z]").alias("n_capitals"),
        count(rf"(?i)\b(?:{'|'.join(ABUSIVE_WORDS)})\b").alias("n_abusive"))
    bits = sum((F.when(F.expr(rule), 1 << bit).otherwise(0)
                for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("long"))


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) != 0


def ablation(stored: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail it alone.

    Rows are first counted by their bits, so at most one row for each
    combination of rules is compared with the policy.
    """
    mask = policy_mask(rules)
    combined = stored.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    one_each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias(
        "bit")) for r in rules)))
    return combined.select("bits", "count", one_each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit").cast("long")) != 0, F.col("count"))
              .otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
        .alias("failing_alone"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    return ledger(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_RULES).alias("base_failed"),
        (~fails(POLICIES[CURRENT_POLICY])).alias("kept"),
        "n_lines", "n_capitals", "n_abusive", "failed_rules")
