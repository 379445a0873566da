"""tablewright: turn messy multi-feed exports into clean, keyed relational tables on Spark.

The package is layered:

* ``functions`` -- column expressions that parse and standardize text values
  (flags, codes, markers, offset/UTC/epoch timestamps, dates, money).
* ``operators`` -- generic ``DataFrame -> DataFrame`` building blocks: duplicate
  reports, dense surrogate ids, vocabulary lookups, conflict pairs, key checks
  and column profiles.
* ``sources`` -- reading raw feeds with declared schemas, positional staging,
  and writing tables so that a set of outputs is published all at once.
* ``plans`` -- the goal-tracking warehouse built from those pieces: staging,
  cleaning, audits, normalization into lookup and fact tables, key checks and
  the analyses run on the result.
* ``streaming`` -- the datapoint cleaning, de-duplication and daily totals as
  Structured Streaming jobs.
"""

__version__ = "0.1.0"
