"""Household savings-group reporting, analytics and data quality jobs on Apache Spark.

Start with :mod:`hearthbook.jobs` (one function per job) or compose the pieces in
:mod:`hearthbook.sources`, :mod:`hearthbook.plans` and :mod:`hearthbook.sinks`.
"""

__version__ = "0.1.0"
