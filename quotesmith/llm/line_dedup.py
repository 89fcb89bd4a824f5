"""Remove repeated passages of lines across a corpus, with overlapping three-line windows.

Every run of three consecutive lines is hashed, with one blank line thought before and after each text, so short texts and
the edges of longer ones have windows too.  Where a window occurs more than once anywhere in the
corpus, its first place (by ``doc_id``, then line) is kept and every later place is covered; the lines of
all covered windows, merged into runs, are removed.  So each removed line that is not blank still stands at an earlier place.

Only DataFrame functions are used.  The windows are reduced to one row per distinct hash before the shuffle,
so a passage that fills a third of the corpus costs no single task more than others; the join back to its places
is an ordinary equi-join that adaptive execution may split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.texts import documents

WINDOW = 3
BLANKS = " \t\r\n\x0b\x0c"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(lines: Column) -> Column:
    """A struct (line, hash, check) for each three-line window that holds more than blanks.

    ``lines`` begin and end with the added blank line; ``line`` counts from the text's own first one, so it may be -1.
    """
    last = F.size(lines) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    worded = F.filter(starts, lambda i: F.btrim(F.array_join(F.slice(lines, i + 1, WINDOW), ""), F.lit(BLANKS)) != "")
    return F.transform(worded, lambda i: F.struct(
        (i - 1).alias("line"),
        F.xxhash64(F.slice(lines, i + 1, WINDOW)).alias("hash"),
        F.hash(F.slice(lines, i + 1, WINDOW)).alias("check")))


def _kept_lines(lines: Column, covered: Column) -> Column:
    """The lines outside all windows that start at ``covered`` (ascending line numbers); windows may reach beyond the text."""
    starts = F.filter(covered, lambda s, i: (i == 0) | (s - F.get(covered, i - 1) > WINDOW))
    ends = F.filter(covered, lambda s, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1) - s > WINDOW))
    return _let(F.struct(starts.alias("starts"), ends.alias("ends")), lambda runs: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(runs["starts"])),
        lambda r: _let(
            F.when(r == 0, F.lit(0)).otherwise(F.get(runs["ends"], r - 1) + WINDOW),
            lambda after: F.slice(lines, after + 1, F.greatest(F.coalesce(F.get(runs["starts"], r), F.size(lines)) - after, F.lit(0)))))))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), ``text`` without its repeated passages,
    ``n_lines`` and ``n_removed``.

    Of a text that repeats an earlier one nothing but blank lines stays, however short it is.  A null text stays null with no
    lines; an empty text is one empty line.  Windows of blank lines only are ignored.  Rows equal in id and text are the
    same document and get the same result; a null id sorts first.  Because the input row is kept in one
    struct, its column names cannot clash with those made here.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    body, blank = F.col("document")[text], F.array(F.lit(""))
    windows = (rows.select(F.col("document")[doc_id].alias("id"), F.xxhash64(body).alias("digest"),
                           F.explode(_let(F.concat(blank, F.split(body, "\n", -1), blank), _window_hashes)).alias("w"))
               .select("w.hash", "w.check", F.struct("id", "digest", "w.line").alias("place")))
    repeated = (windows.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    covered = (windows.join(repeated, ["hash", "check"]).where(~F.col("place").eqNullSafe(F.col("first")))
               .groupBy(F.col("place.id").alias("covered_id"), F.col("place.digest").alias("covered_digest"))
               .agg(F.sort_array(F.collect_set("place.line")).alias("covered")))
    found = rows.join(covered, F.col("document")[doc_id].eqNullSafe(F.col("covered_id")) & (F.xxhash64(body) == F.col("covered_digest")), "left")
    found = found.select("document", body.alias("body"), "covered")
    kept = F.when(F.col("covered").isNotNull(), _let(F.split("body", "\n", -1), lambda lines: F.struct(
        F.size(lines).alias("n_lines"), _kept_lines(lines, F.col("covered")).alias("lines"))))
    n_lines = F.when(F.col("body").isNull(), 0).otherwise(F.coalesce(F.col("kept.n_lines"), F.size(F.split("body", "\n", -1))))
    return (found.select("document", "body", kept.alias("kept"))
            .select("document",
                    F.when(F.col("kept").isNull(), F.col("body")).otherwise(F.array_join("kept.lines", "\n")).alias("text"),
                    n_lines.cast("long").alias("n_lines"),
                    F.when(F.col("kept").isNull(), 0).otherwise(F.col("kept.n_lines") - F.size("kept.lines")).cast("long").alias("n_removed")))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the passages removed that the corpus already holds at an earlier place."""
    return remove_repeated_lines(documents(spark, base).select("doc_id", "text")).select("document.doc_id", "text", "n_lines", "n_removed")
