"""shelfcast: retail demand forecasting and inventory analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` transformations that
compose into the daily forecasting run:

* ``sources``   - declared schemas, table readers with arrival order, ingest.
* ``functions`` - column helpers (half-to-even rounding, truthy text, labels).
* ``operators`` - dedup, joins, features, business rules, feedback, risk,
  reports and the review workflow, each a plain DataFrame transformation.
* ``plans``     - the composed jobs: daily panel, feature matrix, scoring run,
  output writing, model training, and one ``(spark, root)`` function per
  named query.
* ``streaming`` - Structured Streaming versions of scoring, alert digests and
  review-decision upkeep.
"""

__version__ = "0.1.0"
