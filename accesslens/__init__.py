"""accesslens: access-log and text analytics as Spark DataFrame jobs.

The package turns raw log lines into typed records, summarises traffic per
user and service provider, builds per-user provider profiles, counts words,
and writes results as delimited text or one folder per provider bucket.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans it and the same code runs on a laptop or
a cluster.
"""

from accesslens.session import build_session, work_dir, fresh_path

__all__ = ["build_session", "work_dir", "fresh_path"]
