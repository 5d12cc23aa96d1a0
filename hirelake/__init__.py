"""hirelake: recruitment-marketplace analytics on Apache Spark.

Every job here is a DataFrame (or Structured Streaming) transformation over
whole snapshot tables of a job board and its API event log: job, company and
candidate search, ratings and rankings, hiring dashboards, resume assembly,
replay of change requests, payment-callback verification and settlement,
identity resolution, backfills and integrity checks.

Public functions take ``(spark, source, **params)`` where ``source`` is either
a folder holding one Parquet file per table or a :class:`Catalog`.
"""

from hirelake.sources.catalog import Catalog, catalog

__all__ = ["Catalog", "catalog"]
