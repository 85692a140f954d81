"""Declared schemas of the landing tables. Tables are always read with these
types and never inferred."""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

EDITION_DOCS = StructType([
    StructField("fetch_id", LongType()),
    StructField("edition_id", LongType()),
    StructField("year", IntegerType()),
    StructField("source_path", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("payload", StringType()),
])

EDITION_CATALOG = StructType([
    StructField("edition_id", LongType()),
    StructField("competition_code", StringType()),
    StructField("competition", StringType()),
    StructField("year", IntegerType()),
    StructField("host", StringType()),
    StructField("source_path", StringType()),
    StructField("listed_at", TimestampType()),
])

REPORT_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("endpoint", StringType()),
    StructField("edition_id", LongType()),
    StructField("row_limit", IntegerType()),
    StructField("export_of", StringType()),
    StructField("export_format", StringType()),
    StructField("client_id", StringType()),
    StructField("user_agent", StringType()),
])

# The raw layer: the current valid document of each edition.
RAW_EDITIONS = StructType([
    StructField("edition_id", LongType()),
    StructField("year", IntegerType()),
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("payload", StringType()),
])
