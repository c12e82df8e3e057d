"""dealerpulse: dealer sell-out KPIs, peer benchmarks, profiles and visit briefs on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
own functions.  The reporting date, the region scope, the category list and all
thresholds are parameters, so the same code serves a daily run, a backfill and a
unit test.
"""

__version__ = "0.1.0"
