"""densitywatch: Gaussian anomaly detection for labelled transaction tables on Spark.

The library loads and validates transaction records, encodes and transforms
their fields into features, splits them reproducibly into train,
cross-validation and test sets, fits per-feature Gaussian models, tunes the
alert threshold by F1, reports what was caught and missed, and projects rows
onto principal components for inspection. Every row-level step is a Spark
DataFrame operation; only k-by-k matrices (k features) reach the Spark driver.

Layout:

* ``functions``  column expressions: type and account codes, feature powers,
  hash draws.
* ``sources``    readers with declared schemas, validation with quarantine,
  the CSV feed parser, the settings table and the report sink.
* ``operators``  DataFrame -> DataFrame steps: features, sampling and splits,
  Gaussian fits and scores, threshold sweeps, evaluation, PCA, profiles.
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  Structured Streaming versions of ingestion and scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
