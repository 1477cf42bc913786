"""likewise: content-based item similarity and recommendation on Spark.

The package turns item catalogs into bags of tokens, scores pairs of items by
the tokens they share, and answers nearest-neighbour, multi-seed
recommendation, lookup and paged search requests. Every operator takes and
returns DataFrames, so one job answers one request or a whole table of them.

Subpackages:

* ``functions``  column expressions (JSON cells, name lists, token cleaning, regex)
* ``sources``    declared schemas, table readers and writers
* ``operators``  DataFrame operators (features, pairs, neighbours, edges, ...)
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the serving jobs
"""

__version__ = "0.1.0"
