"""Readers for the landing tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def allow_repeated_members(spark: SparkSession) -> None:
    """Let documents repeat a member name; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_edition_docs(spark: SparkSession, root: str) -> DataFrame:
    """Fetch rows of edition documents, one row per delivery (copies included).

    Documents are parsed where they are scanned, so the landing files should have
    row groups of some 16 MB, each of which one task can read.
    """
    allow_repeated_members(spark)
    return spark.read.schema(schemas.EDITION_DOCS).parquet(table_path(root, "edition_docs"))


def read_edition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The editions the service expects to load."""
    return spark.read.schema(schemas.EDITION_CATALOG).parquet(table_path(root, "edition_catalog"))


def read_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests to the report service (copies included)."""
    return spark.read.schema(schemas.REPORT_REQUESTS).parquet(table_path(root, "report_requests"))
