"""Hospital readmission analytics on Spark.

The package turns tables of hospital stays, patients and diagnosis-related
groups into readmission labels, rates, model features, a random-forest risk
model, bulk scores, discharge worklists and cohort comparisons.  Every
operator is a ``DataFrame -> DataFrame`` function or a ``pyspark.ml`` stage,
so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- table schemas, readers, text and JSON formats, snapshots.
* ``functions`` -- column expressions: category rules, codebooks, ages,
  time parsing, keyed random numbers, display formatting.
* ``operators`` -- relational building blocks: stay pairing, DRG means,
  rates, profiles, cohorts and histograms, sampling, worklist queries.
* ``model``     -- feature vectors, class balancing, forests, tree votes, AUC.
* ``plans``     -- end-to-end jobs that read the raw tables from a folder.
* ``streaming`` -- Structured Streaming versions of the scoring and
  worklist jobs.
"""

__all__ = ["session"]
