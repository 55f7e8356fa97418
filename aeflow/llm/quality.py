"""Quality rules: text statistics of each document, and lines that too many documents of a host share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import WORD, identified, restored, stored, table, text_hash

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line in more documents of one host than this is boilerplate there.
MAX_LINE_DOCUMENTS = 50
# A document is depleted when removal leaves less than this percentage of its words.
MIN_LEFT_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits, punctuation and spacing.

    A line of nothing else is hashed as it is.
    """
    plain = F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}0-9]+", " "))
    return F.xxhash64(F.when(plain == "", line).otherwise(plain))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the list."""

    def windows(w: Column) -> Column:
        gram = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("g"), i.alias("i"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), gram))

    def starts(s: Column) -> Column:
        # Equal windows are neighbours in the sorted list; get() gives null beyond its ends.
        same = lambda x, k: F.coalesce(F.get(s, k)["g"] == x["g"], F.lit(False))
        found = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(positions: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
        return F.aggregate(positions, first, step)["n"]

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(_let(_let(words, windows), lambda s: covered(starts(s))))


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row per document with its word, symbol and repetition counts and its line hashes.

    The table is stored, so texts are read once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = lines_with_words(F.col("text"))
    rows = df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source"))).alias("host"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform(lines, lambda x: F.struct(line_hash(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"))).alias("lines"),
        text_hash(F.col("text")).alias("text_hash"),
        F.coalesce(F.col("doc_id").cast("long"), text_hash(F.col("text"))).alias("rank"),
    )
    return stored(rows, "document-statistics")


def boilerplate_lines(statistics: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Lines that more than ``max_documents`` documents of a host share: host, line, first.

    Exact copies of a document count as one, so that they don't make its own lines look
    like boilerplate. ``first`` is the smallest doc_id with the line; that document keeps
    the line, so no text is lost altogether. Documents without an id count by their hash.
    """
    lines = F.array_distinct(F.transform("lines", lambda x: x["line"]))
    rows = statistics.select("rank", "host", "text_hash", F.explode(lines).alias("line"))
    by_text = rows.groupBy("host", "line", "text_hash").agg(F.min("rank").alias("first"))
    counts = by_text.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
    return counts.where(F.col("documents") > max_documents).select("host", "line", "first")


def judge_documents(
    docs: DataFrame,
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Statistics and verdict for each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive), n_removed_words (in boilerplate lines),
    removed_lines (their hashes), text_hash and kept: false if base_failed, or if removing
    boilerplate leaves less than ``min_left_percent`` of the words.

    Null texts count as empty and fail; null sources are one host; rows with the same or
    no doc_id are judged one by one; other columns are ignored. An empty table gives no rows.
    """
    statistics = document_statistics(docs)
    lines = statistics.select("row", "rank", "host", F.explode("lines").alias("l")).select("row", "rank", "host", "l.line", "l.words")
    removed = lines.join(boilerplate_lines(statistics, max_line_documents), ["host", "line"]).where("rank != first")
    removed = removed.groupBy("row").agg(F.sum("words").alias("removed"), F.collect_set("line").alias("removed_lines"))
    df = statistics.drop("lines").join(removed, "row", "left")
    n_removed = F.coalesce("removed", F.lit(0)).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = 100 * (F.col("n_words") - n_removed) >= min_left_percent * F.col("n_words")
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & left).alias("kept"), n_removed.alias("n_removed_words"), "removed_lines", "text_hash",
    )


def good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns stay as they are.

    Rows equal in doc_id and text stay if one of them passes. A column n_chars, if there
    is one, follows the text.
    """
    verdict = judge_documents(docs, **limits).where("kept").groupBy(F.col("doc_id").cast("long").alias("kept_id"), "text_hash")
    verdict = verdict.agg(F.array_distinct(F.flatten(F.collect_set("removed_lines"))).alias("lines"))
    df = identified(docs).join(verdict, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("text_hash")))
    rest = F.filter(F.split("row.text", "\n", -1), lambda x: ~F.array_contains("lines", line_hash(x)))
    return restored(df, docs, F.when(F.size("lines") > 0, F.array_join(rest, "\n")))


def judge_all_documents(spark, folder: str) -> DataFrame:
    """Statistics and verdict for the whole documents table."""
    return judge_documents(table(spark, folder, "documents")).drop("removed_lines", "text_hash")
