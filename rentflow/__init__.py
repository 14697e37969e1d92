"""rentflow: Spark jobs for an equipment-rental business.

Reports on products, renters and price categories, data-quality checks, and
posting of payment and rental-line requests in batch or from a stream.  Every
job is a function from DataFrames to DataFrames; ``rentflow.jobs`` wraps each
one as ``job(spark, path)`` that reads the tables under ``path``.
"""

__all__ = ["jobs", "session"]
