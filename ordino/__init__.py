"""ordino: ordering, ranking and modelling of large tables on Spark.

Every operator is a plain function from DataFrames to DataFrames, planned by
Catalyst. The package is organised as:

* ``sources``   - readers and writers for key/value text, JSON records, link
  lists and adjacency maps, plus the table loader;
* ``functions`` - column expressions shared by the operators (trimming,
  tokenising, reproducible hashes, page normalisation);
* ``operators`` - sorting, bucketing, boundaries, sampling, graph ranking,
  Markov chains, centrality, regression trees and user code;
* ``plans``     - named jobs over the tables of a data folder;
* ``streaming`` - incremental versions of some jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
