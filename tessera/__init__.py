"""tessera: statistical business analytics as Spark DataFrame jobs.

Operators take DataFrames and column names and return DataFrames; plans wire
operators to the marketplace tables; streaming holds the incremental jobs.
"""

from tessera.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
