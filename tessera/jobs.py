"""Command-line runner: one job, input table folder in, tab-separated lines out.

    python -m tessera.jobs top_localities --input /data/tables --output /data/out
    python -m tessera.jobs kmeans_clusters --input /data/tables --output /data/out --k 12

Each run writes into a new ``run=<timestamp>-<id>`` folder under ``--output``; the
latest run folder is the current result. Nothing under ``--output`` is deleted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tessera.plans import apps, cytometry, genes, geo, images
from tessera.session import get_session
from tessera.sources.text import new_run_folder, to_text_line

JOBS = {
    "locality_photo_counts": (geo.locality_photo_counts, ["locality", "n_photos"]),
    "top_localities": (geo.top_localities, ["locality", "n_photos"]),
    "top_locality_tags": (geo.top_locality_tags, ["locality", "n_photos", "top_tags"]),
    "researcher_measurement_counts": (cytometry.researcher_measurement_counts, ["researcher", "n_measurements"]),
    "kmeans_clusters": (cytometry.kmeans_clusters, ["cluster_id", "n_points", "ly6c", "cd11b", "sca1"]),
    "trimmed_kmeans_clusters": (cytometry.trimmed_kmeans_clusters,
                                ["cluster_id", "n_points", "ly6c", "cd11b", "sca1"]),
    "cancer_gene_counts": (genes.cancer_gene_counts, ["disease", "n_patients"]),
    "frequent_gene_sets": (genes.frequent_gene_sets, None),
    "gene_association_rules": (genes.gene_association_rules, None),
    "similarity_bayes_predictions": (apps.similarity_bayes_predictions, ["app_id", "prediction"]),
    "classifier_evaluation": (apps.classifier_evaluation,
                              ["class", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"]),
    "adaboost_report": (images.adaboost_report, ["class", "precision", "recall", "f1", "support"]),
    "random_forest_report": (images.random_forest_report, ["class", "precision", "recall", "f1", "support"]),
    "neural_classifier_score": (images.neural_classifier_score, ["n", "loss", "accuracy"]),
}


def _line_columns(name: str, df):
    cols = JOBS[name][1]
    if cols is not None:
        return [F.col(c) for c in cols]
    if name == "frequent_gene_sets":
        return [F.col("support"), F.array_join(F.transform("items", lambda x: x.cast("string")), "\t")]
    return [F.array_join(F.transform("antecedent", lambda x: x.cast("string")), ","),
            F.array_join(F.transform("consequent", lambda x: x.cast("string")), ","),
            F.col("support"), F.col("confidence")]


def main(argv=None) -> str:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder receiving run folders of text lines")
    parser.add_argument("--k", type=int, default=None, help="number of clusters for the k-means jobs")
    parser.add_argument("--save-model", default=None, help="folder for the fitted similarity-Bayes model")
    args = parser.parse_args(argv)
    spark = get_session(f"tessera-{args.job}")
    fn = JOBS[args.job][0]
    kwargs = {"k": args.k} if args.k and args.job.endswith("kmeans_clusters") else {}
    df = fn(spark, args.input, **kwargs)
    if args.save_model and args.job == "similarity_bayes_predictions":
        apps.fitted_model(spark, args.input).write.mode("errorifexists").parquet(new_run_folder(args.save_model))
    if args.job == "frequent_gene_sets":
        df = df.orderBy(F.desc("support"), "items")
    target = new_run_folder(args.output)
    df.select(to_text_line(_line_columns(args.job, df))).write.mode("errorifexists").text(target)
    print(target)
    return target


if __name__ == "__main__":
    main()
