"""Reading the raw event export.

The export arrives as date shards (one or more Parquet files per day).  The
reader takes a file, a folder or a glob and returns one table with the
declared nested schema.  Before any row is returned, every file's footer is
checked against that schema; a file that lacks a declared column or stores it
with another type fails the read.  Spark's own reader fetches the footers, many
at a time, so the check works on every store that Spark can read, with the
session's credentials.  Merging all schemas in one job would not do: it hides a
column that only some files lack.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from waypoint.schemas import CRM_ACCOUNTS, LEAD_CONTACTS, RAW_EVENTS

#: Footers read at the same time; each is a Spark job of one short task.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A shard file does not conform to the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _spark_type_text(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_spark_type_text(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_spark_type_text(dt.elementType)}>"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def _stored_schema(spark: SparkSession, uri: str) -> T.StructType:
    """Schema in one file's footer, read by a Spark task through the file system that Spark uses for the path."""
    # inputFiles() gives URIs, but the reader takes plain paths, in which glob characters are escaped.
    return spark.read.parquet(re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))).schema


def check_shard_schemas(spark: SparkSession, files: list[str], schema: T.StructType) -> list[tuple[str, str]]:
    """Return (file, problem) for every file that does not conform to ``schema``."""
    expected = {f.name: _spark_type_text(f.dataType) for f in schema.fields}

    def problems(uri: str) -> list[tuple[str, str]]:
        found = {f.name: _spark_type_text(f.dataType) for f in _stored_schema(spark, uri).fields}
        return [(uri, f"column {name} is {found[name]}, declared {text}" if name in found else f"missing column {name}")
                for name, text in expected.items() if found.get(name) != text]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return [problem for found in pool.map(problems, files) for problem in found]


def read_events(spark: SparkSession, path: str, schema: T.StructType = RAW_EVENTS,
                validate: bool = True) -> DataFrame:
    """All shards under ``path`` as one table with the declared ``schema``.

    Rows come back exactly as stored: repeats, NULL or empty lists, repeated
    parameter keys, empty strings and case are kept.  Nothing is filtered.
    """
    df = spark.read.schema(schema).parquet(path)
    if validate:
        problems = check_shard_schemas(spark, list(df.inputFiles()), schema)
        if problems:
            detail = "; ".join(f"{p}: {why}" for p, why in problems[:10])
            raise SchemaMismatch(f"{len(problems)} schema problem(s) in {path}: {detail}")
    return df


def read_contacts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEAD_CONTACTS).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CRM_ACCOUNTS).parquet(path)
