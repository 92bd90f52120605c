"""Lexicon-based moderation analytics on Spark.

Finds lexicon terms in posts, flags posts that carry them, and reports daily
volume, top users and keyword trends.  Every operator is a DataFrame
transformation built from Spark's built-in functions, so the same code runs on
a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
