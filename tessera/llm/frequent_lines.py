"""Remove lines that many documents share, such as menus and notices.

The index of lines is a set of sorted runs in levels. A run holds line digests and the number
of documents with each. A new batch of documents first leaves out, by a merge join against the
runs, the lines that a run has already counted often enough, then adds the rest as a run of
its own. When a level has ``FANOUT`` runs, they become one run of the next level, so that few
runs are read however many batches came before.

All steps are joins and aggregates over 128-bit digests; a line that a third of all documents
share is one row per task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import unused_name
from tessera.session import ensure_checkpoint_dir, scratch_path

FANOUT = 4
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key_high", "key_low"]
ROW = ["row_high", "row_low"]
RUN = f"{KEY[0]} long, {KEY[1]} long, n_docs long"
LINES = f"{ROW[0]} long, {ROW[1]} long, place int, {KEY[0]} long, {KEY[1]} long, part int"


def _digest(names: list[str], *values: Column) -> list[Column]:
    """128 bits in two columns."""
    return [F.xxhash64(*values).alias(names[0]), F.xxhash64(F.lit(1), *values).alias(names[1])]


def lines_of(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 1) -> DataFrame:
    """One row for every line whose key has ``min_chars`` characters: its document, place and key.

    The key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    keys = F.transform(lines_of(F.col(text)), lambda line: F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower()))
    placed = docs.select(*_digest(ROW, F.col(doc_id), F.col(text)), F.posexplode(keys).alias("place", "key"))
    return placed.where(F.length("key") >= min_chars).select(*ROW, "place", *_digest(KEY, F.col("key")))


class LineRuns:
    """How many documents have each line, in sorted runs under ``folder``.

    A count stops being kept exactly once it has reached ``enough``. Runs that were merged
    stay in the folder, unread.
    """

    def __init__(self, spark: SparkSession, folder: str, enough: int):
        self.spark, self.folder, self.enough = spark, folder, enough
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Count the ``line_digests`` of documents that were not added before."""
        new = lines.groupBy(*KEY).agg(F.count_distinct(*ROW).alias("n_docs"))
        if any(self.levels):
            settled = self._read(sum(self.levels, [])).where(F.col("n_docs") >= self.enough).select(*KEY)
            new = new.join(settled.hint("merge"), KEY, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._read(self.levels[level]), []
            level += 1
            self._write(_summed(merged), level)

    def frequent(self) -> DataFrame:
        """Keys of the lines that ``enough`` documents have, as a table of its own.

        Being stored, it has a known size: Spark broadcasts it if it is small, and otherwise
        splits the documents of a very common line over several tasks.
        """
        path = f"{self.folder}/frequent-{self.written}"
        _summed(self._read(sum(self.levels, []))).where(F.col("n_docs") >= self.enough).write.parquet(path)
        self.written += 1
        return self.spark.read.schema(RUN).parquet(path).select(*KEY)

    def _read(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.schema(RUN).parquet(run) for run in runs])

    def _write(self, counts: DataFrame, level: int) -> None:
        run = f"{self.folder}/level-{level}-run-{self.written}"
        counts.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(run)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))


def without_lines(docs: DataFrame, lines: DataFrame, frequent: DataFrame, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines whose keys are in ``frequent``; see ``remove_frequent_lines``.

    ``lines`` are the ``line_digests`` of ``docs``.
    """
    n_lines, n_dropped = (unused_name(docs, c) for c in ("n_lines", "n_dropped"))
    places = F.array_sort(F.collect_set("place"))
    hits = lines.join(frequent, KEY, "left_semi").groupBy(*ROW).agg(places.alias("places"))
    # The stretches of lines between dropped ones.
    kept = hits.select(*ROW, F.size("places").alias("hits"), F.zip_with(
        F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.lit(2**31 - 1))),
        lambda before, after: F.struct((before + 2).alias("start"), (after - before - 1).alias("n"))).alias("kept"))
    # The split lines pass the join, so that no later expression splits a text once per stretch.
    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("other"),
                        F.when(F.col(text).isNotNull(), F.lit(True)).alias("has_text"),
                        *_digest(ROW, F.col(doc_id), F.col(text)), lines_of(F.col(text)).alias("lines"))
    joined = given.join(kept, ROW, "left")
    stay = F.when(F.col("kept").isNull(), F.col("lines")).otherwise(
        F.flatten(F.transform("kept", lambda k: F.slice("lines", k["start"], k["n"]))))
    columns = [F.when(F.col("has_text"), F.array_join(stay, "\n")).alias(c) if c == text else F.col(f"other.`{c}`")
               for c in docs.columns]
    return joined.select(*columns, F.size("lines").cast("long").alias(n_lines),
                         F.coalesce("hits", F.lit(0)).cast("long").alias(n_dropped))


def remove_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text",
                          doc_id: str = "doc_id", batches: int = 8) -> DataFrame:
    """``docs`` without any line that ``min_docs`` documents or more have, and two counts.

    Lines are alike if they differ only in ASCII white space at their ends and in the case of
    A-Z; lines with fewer than ``min_chars`` other characters always stay. ``n_lines`` counts
    the lines as given, ``n_dropped`` those removed. All rows stay; rows equal in id and text
    count as one document. A null text has one empty line and stays null, and a text that
    loses all its lines is empty. Other columns pass through; added columns whose name is
    taken get an underscore.

    The documents go through the index in ``batches`` parts. To keep an index over batches
    that arrive one by one, use ``LineRuns``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "lines")
    part = F.pmod(ROW[0], F.lit(batches)).alias("part")
    line_digests(docs, text, doc_id, min_chars).select("*", part).write.partitionBy("part").parquet(f"{folder}/digests")
    lines = spark.read.schema(LINES).parquet(f"{folder}/digests")
    runs = LineRuns(spark, folder, min_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("part") == number))
    return without_lines(docs, lines, runs.frequent(), text, doc_id)


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines at least ten documents share, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_frequent_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
