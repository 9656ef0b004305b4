"""fuzzframe: interpretable fuzzy-rule classification of large measurement tables on Spark.

The library turns per-entity observation tables (one entity is one exported
patient file) into profiles, repaired feature tables, fuzzy-rule scores and
classification metrics.  Every step is a DataFrame transformation or a Spark ML
stage, so the same code runs on a laptop or on a cluster.

Subpackages
-----------
sources    reading the observation tables, raw CSV lines and CSV files; CSV sinks
functions  Column-expression builders (membership degrees, centroids, safe maths)
operators  DataFrame -> DataFrame operators (deduplication, cleaning, profiling,
           rule scoring, Sugeno models, metrics, sampling, MLlib models)
plans      named jobs that wire the operators into the entity and observation workflows
streaming  Structured Streaming versions of the ingest and entity-mean jobs
"""

__version__ = "0.1.0"
