"""entityforge: build a conformed course dimension from raw, versioned source tables on Spark.

The library is a set of DataFrame and Column operators (``functions``, ``operators``,
``sources``) composed into batch jobs and reports (``plans``) and continuous jobs
(``streaming``). Every operator is a lazy Spark transformation; only sinks trigger work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
