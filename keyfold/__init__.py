"""keyfold: keyed batch analytics on raw text lines and tables, on Spark.

Line and key-value readers, Java-faithful field and number parsing, keyed
sums, counts and ordered concatenation, sorted and sharded text exports, user
mapper and reducer callbacks, and streaming jobs that keep totals current as
files land. Every operator takes and returns DataFrames and leaves planning to
Spark.
"""

__version__ = "0.1.0"
