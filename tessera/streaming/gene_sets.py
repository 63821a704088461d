"""Frequent gene sets of cancer patients, kept current while patient files arrive.

Sets somewhat below the threshold are known with their exact support too, so that a batch
usually only adds what its own patients hold. A set that is not known had little support so
far; until enough patients have arrived to lift one over the threshold, nothing else is done.
Then the patients since the last such time are mined by themselves, and only sets frequent
among them are counted in the older ones. So each patient is mined once, and the result
always equals that of mining all patients.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import itemsets
from tessera.operators.patterns import frequent_patterns
from tessera.sources.tables import PATIENTS
from tessera.streaming.changelog import batch_writer, last_batch, read_batches


def supports(sets: DataFrame, baskets: DataFrame) -> DataFrame:
    """(items, support) of the ``sets`` that some basket holds; both have sorted ``items``."""
    held = baskets.groupBy(F.col("items").alias("basket")).agg(F.count("*").alias("n")).select(
        "basket", "n", F.explode("basket").alias("first"))
    return (held.join(sets.select("items", F.get("items", F.lit(0)).alias("first")), "first")
            .where(F.size(F.array_except("items", "basket")) == 0)
            .groupBy("items").agg(F.sum("n").alias("support")))


def _added(*counts: DataFrame) -> DataFrame:
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("items").agg(F.sum("support").alias("support"))


def set_updater(output_dir: str, min_support: float, max_size: int | None, known_share: float = 0.8):
    """A ``foreachBatch`` function that takes baskets (``items``, sorted) and updates all supports.

    A set is known from ``known_share`` of the threshold on. ``output_dir`` belongs to one
    choice of these settings. A batch that runs again starts from the state before it.
    """
    baskets_dir, sets_dir = f"{output_dir.rstrip('/')}/baskets", f"{output_dir.rstrip('/')}/sets"
    keep_baskets, keep_sets = batch_writer(baskets_dir), batch_writer(sets_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keep_baskets(batch.select("items"), batch_id)
        arrived = read_batches(spark, baskets_dir, batch_id, batch_id)
        n = arrived.count()
        # ``unknown``: the most support that a set not known had after batch ``mined``, with ``n_mined`` baskets.
        mined, n_mined, unknown, sets = -1, 0, 0, None
        if batch_id > 0:
            before = read_batches(spark, sets_dir, batch_id - 1, batch_id - 1)
            last = before.where(F.size("items") == 0).first()
            n, mined, n_mined, unknown = n + last["support"], last["mined"], last["n_mined"], last["unknown"]
            sets = before.where(F.size("items") > 0).select("items", "support")
        threshold = math.floor(min_support * n)
        known = sets
        if known is not None:
            sets = _added(known, supports(known, arrived))
        if unknown + n - n_mined >= max(threshold, 1):
            least = max(math.floor(known_share * min_support * n), 1)
            found = frequent_patterns(read_batches(spark, baskets_dir, mined + 1, batch_id), least - unknown, max_size)
            found = found.select("items", "support")
            if known is not None:
                found = found.join(known, "items", "left_anti")
                older = supports(found, read_batches(spark, baskets_dir, 0, mined)) if mined >= 0 else found.limit(0)
                found = sets.unionByName(_added(found, older))
            sets, mined, n_mined, unknown = found, batch_id, n, least - 1
        everyone = spark.range(1).select(F.array().cast("array<int>").alias("items"), F.lit(n).cast("long").alias("support"))
        rows = everyone if sets is None else everyone.unionByName(sets)
        state = {"threshold": threshold, "mined": mined, "n_mined": n_mined, "unknown": unknown}
        keep_sets(rows.withColumns({name: F.lit(value).cast("long") for name, value in state.items()}), batch_id)

    return update


def gene_sets_stream(spark: SparkSession, source_dir: str, expression: DataFrame, checkpoint_dir: str, output_dir: str,
                     min_support: float = 0.3, max_size: int | None = 3,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read the patient files now in ``source_dir`` that earlier runs have not read, and update the gene sets.

    A basket holds the genes that a cancer patient expresses strongly, by the readings in
    ``expression`` when the patient arrives. A patient seen again counts once.
    """
    update = set_updater(output_dir, min_support, max_size)

    def add_patients(patients: DataFrame, batch_id: int) -> None:
        genes = itemsets.cancer_baskets(patients, itemsets.strong_expression(expression))
        update(genes.groupBy("patient_id").agg(F.array_sort(F.collect_set("gene_id")).alias("items")), batch_id)

    reader = spark.readStream.schema(PATIENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    patients = itemsets.cancer_patients(reader.parquet(source_dir))
    return (patients.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(add_patients).trigger(availableNow=True).start())


def current_gene_sets(spark: SparkSession, output_dir: str) -> DataFrame:
    """(items, size, support) of the sets that are frequent after the last batch."""
    folder = f"{output_dir.rstrip('/')}/sets"
    last = last_batch(spark, folder)
    sets = read_batches(spark, folder, last, last)
    return (sets.where((F.size("items") > 0) & (F.col("support") >= F.col("threshold")))
            .select("items", F.size("items").alias("size"), "support"))
