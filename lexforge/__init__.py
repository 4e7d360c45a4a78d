"""lexforge: text-dataset preparation on Apache Spark.

Read raw corpora, split them repeatably, clean and encode text, fit a
vocabulary and write padded, shuffled and batched id sequences; plus object
store tools, subsequence search and request-log counts.
"""

__version__ = "0.1.0"
