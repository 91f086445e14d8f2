"""turnscope: flight turnaround difficulty scoring on Spark.

The package turns raw flight, booking, special-service-request and bag feeds
into per-flight turnaround features, scores every day's flights against each
other, and explains the scores with destination, country, delay and
regression summaries. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so plans stay inside the JVM and Catalyst
can prune, push down and reorder them.

Subpackages:

* ``functions``  column expressions: lenient parsing, flags, ratios, text tests
* ``sources``    readers and writers for the input tables and job outputs
* ``operators``  table operators: conforming, rollups, features, scoring,
                 summaries, regression, chart data, data-quality checks
* ``plans``      whole jobs: scoring, explanation, headline, incremental upsert
* ``streaming``  continuously maintained rollups and daily scores
"""

from turnscope.keys import FLIGHT_KEY

__all__ = ["FLIGHT_KEY"]
