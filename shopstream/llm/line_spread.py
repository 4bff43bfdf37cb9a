"""Removal of boilerplate lines that appear on many sites.

A line is boilerplate if it occurs on at least ``min_sites`` distinct sites.
Lines with fewer occurrences than that cannot be, so a plain count per line
hash comes first.  The occurrences of the rest are aggregated to one
HyperLogLog sketch of sites per line; sketches merge, so a line that fills a
third of the corpus is summed up task by task.  Only lines whose estimate lies
close to the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

MIN_SITES = 10
# 2**12 registers estimate within 1.6 percent at one standard deviation; five of them decide.
SKETCH_BITS = 12
ERROR = 0.08
# Tasks among which the places of one line are dealt when they are looked up.
LINE_PARTS = 32
# Blanks at the ends of a line, carriage returns included, do not tell lines apart.
BLANKS = " \t\r\v\f"


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Documents that lose lines: ``doc_id``, ``removed`` (0-based line numbers) and ``clean_text``.

    Reads ``doc_id``, ``text`` and ``source``, the site.  Of every boilerplate
    line the first occurrence (smallest ``doc_id``, then line number) stays, so
    no content leaves the corpus altogether.  Lines are compared with case and
    outer blanks folded, whatever their length; blank lines never count.  A null
    source is a site of its own.
    Documents without removed lines, without text or without id give no row.
    Rows that repeat a ``doc_id`` are treated as copies and give one row each.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text", "source")
    lines = texts.select("doc_id", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("site"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line")).where(
        F.col("line").rlike(r"\S")
    ).select("doc_id", "site", "line_no", F.xxhash64(F.lower(F.trim("line", F.lit(BLANKS)))).alias("line_hash"))
    frequent = lines.groupBy("line_hash").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= min_sites)
    seen = stored(_occurrences(lines, frequent.select("line_hash")))
    repeated = spread_lines(seen, min_sites)
    removed = (
        _occurrences(seen, repeated)
        .where(F.struct("doc_id", "line_no") > F.col("first"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    return (
        texts.join(removed, "doc_id")
        .select("doc_id", "removed", _lines(F.col("text")).alias("lines"))
        .select("doc_id", "removed", F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n").alias("clean_text"))
    )


def spread_lines(seen: DataFrame, min_sites: int) -> DataFrame:
    """``line_hash`` of the lines on ``min_sites`` sites or more, with the ``first`` place of each."""
    sketched = stored(
        seen.groupBy("line_hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc_id", "line_no")).alias("first"),
        )
    )
    close = sketched.where(F.col("sites").between(min_sites * (1 - ERROR) - 1, min_sites * (1 + ERROR) + 1))
    exact = _occurrences(seen, close.select("line_hash")).select("line_hash", "site").distinct().groupBy("line_hash").agg(F.count(F.lit(1)).alias("exact_sites"))
    return sketched.join(exact, "line_hash", "left").where(F.coalesce("exact_sites", "sites") >= min_sites).select("line_hash", "first")


def _occurrences(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Places of the chosen lines, a line's documents dealt to ``LINE_PARTS`` tasks.

    Every chosen line stands for at least ``min_sites`` places, so its copies here add little.
    """
    parts = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))))
    return lines.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(LINE_PARTS)).cast("int")).join(parts, ["line_hash", "part"]).drop("part")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")
