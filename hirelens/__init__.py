"""hirelens: hiring-funnel analytics on Apache Spark.

The library turns the tables of a recruitment agency (hiring firms, vacancies,
candidates, stage events, channel costs, a candidate change feed and model
scores) into reports: funnel conversion, time to fill, sourcing cost per hire,
recruiter performance, BI tables and measures, and a placement model with its
evaluation. Every report is a lazy Spark DataFrame built from DataFrame
operations, so Catalyst plans it and the cluster runs it.
"""

from hirelens.sources.tables import HiringTables, load_tables

__all__ = ["HiringTables", "load_tables"]
