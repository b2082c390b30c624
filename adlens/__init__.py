"""adlens: mobile-advertising log analytics on Spark DataFrames.

Raw comma-separated ad logs become a typed table; reports count traffic by
region, compute ad-funnel metrics, resolve app names through a dictionary,
tag devices by ad-slot type and export results to files, databases and
key-value stores. Everything is expressed with Spark's own DataFrame
operators so the same code runs on a laptop or a cluster.
"""

from adlens.schema import LOG_SCHEMA, log_schema

__all__ = ["LOG_SCHEMA", "log_schema"]
