"""tessera: batch analytics jobs as composable Spark DataFrame operators.

Families of jobs: locality rankings over geo-tagged photos, validity filtering and
cohort counts over cytometry measurements, k-means with outlier trimming, frequent
gene sets and association rules, a similarity classifier over text vectors with its
evaluation metrics, and image feature preparation with distributed learners.
"""

__version__ = "0.1.0"
