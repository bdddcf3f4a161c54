"""Delete runs of lines that repeat earlier text of the corpus.

A run is a stretch of whole lines with ``min_words`` words or more.  Every run
that occurs again, in another document or further down in the same one, is
deleted there; its first occurrence stays.  Shorter repeats, such as a common
closing line, stay everywhere.

Fingerprints are chosen by winnowing: in each shortest stretch of lines that
reaches ``min_words`` words, the line with the smallest hash is selected.  Two
equal runs select the same line, so each repeated run is sure to hold a shared
fingerprint, and only the surroundings of shared fingerprints are compared
further.  The match is then extended both ways: stretches that begin at a line
and stretches that end at one are compared whole, and together they reach to
both ends of a repeated run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored

#: Spaces around a line don't count: blank, tab, vertical tab, form feed and carriage return.
_EDGE = " \t\x0b\x0c\r"


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of ``min_words`` words or more from each line on and up to each line.

    ``docs`` has ``id``, ``body`` (a hash of the text) and ``text``.  Returns
    ``id, body, print, print_at, content, first, last``: the selected
    fingerprint and its line, a hash of the stretch, and its first and last
    line.  Lines without a word are skipped.
    """
    line = F.btrim(F.col("line"), F.lit(_EDGE))
    lines = (
        docs.select("id", "body", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("id", "body", "at", line.alias("line")).filter(F.length("line") > 0)
        .select("id", "body", "at", F.xxhash64("line").alias("hash"),
                F.size(F.split("line", r"\s+")).cast("long").alias("words"))
    )
    document = Window.partitionBy("id", "body")
    # repeated rows deal the same lines into one window; each line counts once
    lines = lines.withColumn("before", F.lag("at", 1, -1).over(document.orderBy("at"))).filter(F.col("before") < F.col("at"))
    ends = lines.withColumn("end", F.sum("words").over(document.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    ends = ends.withColumn("start", F.col("end") - F.col("words"))

    def stretch(frame) -> Column:
        selected = F.min(F.struct("hash", "at")).over(frame)
        return F.when(
            F.sum("words").over(frame) >= min_words,
            F.struct(selected["hash"].alias("print"), selected["at"].alias("print_at"),
                     F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
                     F.min("at").over(frame).alias("first"), F.max("at").over(frame).alias("last")))

    both = ends.select(
        "id", "body",
        stretch(document.orderBy("start").rangeBetween(0, min_words - 1)).alias("onward"),
        stretch(document.orderBy("end").rangeBetween(1 - min_words, 0)).alias("back"))
    return (
        both.select("id", "body", F.explode(F.array_distinct(F.array("onward", "back"))).alias("run"))
        .filter(F.col("run").isNotNull()).select("id", "body", "run.*")
    )


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, body, lines``: for each document with repeats, the numbers of the lines to delete."""
    runs = stored(line_runs(docs, min_words), "line-runs")
    place = F.struct("id", "body", "print_at")
    shared = (
        runs.groupBy("print").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .filter(F.col("low") != F.col("high")).select("print")
    )
    matched = runs.join(shared, "print", "left_semi")
    here = F.struct("id", "body", "first", "last")
    origins = (
        matched.groupBy("print", "content")
        .agg(F.min(here).alias("origin"), F.max(here).alias("final"))
        .filter(F.col("origin") != F.col("final")).drop("final")
    )
    same_document = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("body") == F.col("origin.body"))
    later = (
        matched.join(origins, ["print", "content"])
        .filter(F.when(same_document, F.col("first") > F.col("origin.last")).otherwise(here > F.col("origin")))
    )
    spans = F.collect_set(F.sequence("first", "last"))
    return later.groupBy("id", "body").agg(F.array_distinct(F.flatten(spans)).alias("lines"))


def dedup_lines(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated runs of lines cut from the text, and ``lines_cut`` as a last column.

    Documents come in the order of ``id`` (nulls first); the first occurrence
    of a run stays.  A document may lose all lines and is then left with an
    empty text.  A null or empty text stays as it is.  Rows that agree in id
    and text count as one document and are treated alike.  All other columns
    pass through, whatever their names.
    """
    keyed = docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("body"), F.struct("*").alias("row"), F.col(text).alias("text"))
    cuts = repeated_lines(keyed.select("id", "body", "text").filter(F.col("text").isNotNull()), min_words)
    cuts = cuts.select(F.col("id").alias("cut_id"), F.col("body").alias("cut_body"), "lines")
    joined = keyed.drop("text").join(
        cuts, keyed["id"].eqNullSafe(F.col("cut_id")) & (keyed["body"] == F.col("cut_body")), "left")

    def remaining(all_lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lines"))
        return F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n")

    # the lines are bound once, as the only item of an array, instead of being split again for each place
    cleaned = F.transform(F.array(F.split(F.col("row")[text], "\n", -1)), remaining)[0]
    columns = [
        F.when(F.col("lines").isNull(), F.col("row")[c]).otherwise(cleaned).alias(c) if c == text else F.col("row")[c].alias(c)
        for c in docs.columns
    ]
    return joined.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("lines_cut"))
