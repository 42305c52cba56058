"""Publishing relations and upserting into Parquet tables.

* :func:`publish_view` / :func:`publish_table` - the staging and activity
  layers are views; identity, attribution and marts are tables, one folder
  (namespace) per layer, replaced on every run so a rerun never appends.
* :func:`upsert_buckets` - a key-based upsert into a table of its own
  :class:`~waypoint.sources.snapshots.TableSet`: it rewrites only the
  buckets that hold changed keys, so its cost follows the change, not the
  table, and it shows in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from waypoint.session import materialize
from waypoint.sources.snapshots import TableSet

#: Name of an upserted table within its set.
ROWS = "rows"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``name``."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write ``df`` to ``<root>/<layer>/<name>``, replacing what was there."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def stored(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Publish ``df`` as a table and return what was stored."""
    return df.sparkSession.read.schema(df.schema).parquet(publish_table(df, root, layer, name))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data file or partition; writing no rows may leave it empty."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{{*=*,part-*}}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return bool(found)


def upsert_buckets(changes: DataFrame, path: str, keys: Sequence[str], buckets: int = 64,
                   deletes: DataFrame | None = None) -> None:
    """Replace rows of ``path`` whose ``keys`` appear in ``changes`` (or ``deletes``).

    ``changes`` holds the new version of every changed key; keys listed in
    ``deletes`` (same key columns) are removed.  Readers see the table before
    or after the upsert, never in between.  Replaying the same upsert gives
    the same table.  Keys are matched NULL-safely.
    """
    tables = TableSet(changes.sparkSession, path, buckets)
    if deletes is not None:
        changes = changes.transform(materialize)
        deletes = changes.select(*keys).unionByName(deletes.select(*keys))
    tables.put(ROWS, changes, keys, deletes)
    tables.commit()


def read_bucketed(spark: SparkSession, path: str) -> DataFrame | None:
    """The upserted table at ``path``, or None if there is none yet."""
    tables = TableSet(spark, path)
    return tables.read(ROWS) if ROWS in tables.tables else None
