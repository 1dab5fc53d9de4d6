"""Collocation extraction on Spark.

Finds word pairs whose co-occurrence departs from chance in large dated text
corpora: parse yearly 1-gram and 2-gram records, drop malformed records and
stop words, total the counts by decade, score every pair with a numerically
stable log-likelihood ratio (Dunning's G-squared) and rank the best pairs of
every decade.

Every step is a function from DataFrames to DataFrames made of built-in Spark
expressions, so Catalyst plans the whole job and nothing passes through Python
row by row.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
