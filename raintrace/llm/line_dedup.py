"""Removal of passages that repeat across documents, by hashes of short runs of lines.

Winnowing picks the fingerprints: of each shortest run of lines that reaches ``min_words``,
the smallest line hash and its place.  A repeated run repeats its smallest hash, so only
runs whose fingerprint stands in several places go on.  Of those, the hash of the whole
run tells where it comes first in the collection; later copies are cut, and runs that
touch are one match, extended up and down as far as its lines repeat.  The work grows
with the number of lines, and no pairs of documents are made.  All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import stored

BLANK = r"^\s*$"


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows with equal id and text get equal keys, all others different ones."""
    return documents.withColumn("_row", F.xxhash64(F.col("doc_id").cast("string"), F.coalesce("text", F.lit(""))))


def _lines(documents: DataFrame) -> DataFrame:
    """(row, doc_id, pos, i, h, words, after, before) per line with text.

    ``before`` counts the words above the line, ``after`` those up to its end.
    """
    lines = (_keyed(documents.select("doc_id", "text")).where("text is not null")
             .select(F.col("_row").alias("row"), "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
             .where(~F.col("line").rlike(BLANK))
             .select("row", "doc_id", "pos", F.xxhash64("line").alias("h"),
                     F.regexp_count("line", F.lit(r"\S+")).alias("words"))
             .dropDuplicates(["row", "pos"]))
    order = Window.partitionBy("row").orderBy("pos")
    return (lines.withColumn("i", F.row_number().over(order))
            .withColumn("after", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("after") - F.col("words")))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(row, doc_id, u, least, i, end, first, last): the shortest runs of ``min_words`` from each line down and up.

    ``u`` is the hash of the run, ``least`` its fingerprint: the smallest line hash with its line, ``i`` and ``end`` number its lines, ``first`` and ``last`` are their positions.
    """
    down = Window.partitionBy("row").orderBy("before").rangeBetween(0, min_words - 1)
    up = Window.partitionBy("row").orderBy("after").rangeBetween(1 - min_words, 0)

    def run(reach):
        return F.struct(F.xxhash64(F.collect_list("h").over(reach)).alias("u"), F.min(F.struct("h", "i")).over(reach).alias("least"), F.min("i").over(reach).alias("i"), F.max("i").over(reach).alias("end"),
                        F.min("pos").over(reach).alias("first"), F.max("pos").over(reach).alias("last"), F.sum("words").over(reach).alias("words"))

    # A run up that falls short without its last line is also the run down from its first line.
    return (lines.select("row", "doc_id", "words", run(down).alias("down"), run(up).alias("up"))
            .select("row", "doc_id", F.explode(F.array(F.when(F.col("down.words") >= min_words, F.col("down")),
                                                       F.when(F.col("up.words") - F.col("words") >= min_words, F.col("up")))).alias("run"))
            .where("run is not null").select("row", "doc_id", "run.u", "run.least", "run.i", "run.end", "run.first", "run.last"))


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """(row, first, last): runs of lines, by position in the text, that came earlier elsewhere.

    Earlier means in a document of smaller id, or higher up in the same one without
    overlap.  Runs that overlap or follow each other are merged.
    """
    runs = stored(_runs(_lines(documents), min_words), "runs")
    place = F.struct("row", "least.i")
    several = runs.groupBy(F.col("least.h").alias("h")).agg(F.min(place).alias("x"), F.max(place).alias("y")).where("x <> y").select("h")
    runs = runs.withColumn("h", F.col("least.h")).join(several, "h", "left_semi")
    origins = runs.groupBy("u").agg(F.min(F.struct("doc_id", "row", "i")).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    repeats = (runs.join(origins.select("u", "origin"), "u")
               .where((F.col("origin.row") != F.col("row")) | (F.col("origin.i") + F.col("end") - F.col("i") < F.col("i"))))
    order = Window.partitionBy("row").orderBy("i", "end")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("starts", F.coalesce(F.col("i") > covered + 1, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("part"))


def without_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later repeats of passages cut from ``text``, and ``removed_lines``.

    Passages are runs of whole, equal lines with ``min_words`` or more words; blank lines
    don't matter, and those between cut lines go with them.  The first copy of a passage always stays.
    Null and empty texts stay as they are; rows equal in id and text count once and are cut alike.
    A column that is already named ``removed_lines`` is replaced.
    """
    runs = repeated_runs(documents, min_words).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("_runs")).withColumnRenamed("row", "_row")
    split = F.split("text", "\n", -1)
    kept = F.filter(split, lambda line, i: ~F.exists("_runs", lambda r: (i >= r["first"]) & (i <= r["last"])))
    cut = _keyed(documents).join(runs, "_row", "left").withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(split) - F.size("_kept"))
    return (cut.withColumn("removed_lines", removed).withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
            .select(*[c for c in documents.columns if c != "removed_lines"], "removed_lines"))
