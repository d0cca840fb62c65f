"""Tables under lasting names in Spark's catalogue, for readers that know nothing of how they were written.

Every build of a table goes to a folder of its own.  Only when it is complete
does the name move to that folder, so a reader finds the old rows or the new
ones, by name and in the files alike, and a build that fails leaves the name
where it was.  Folders of earlier builds stay for the storage's retention rule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_build(df: DataFrame, folder: str, sort_by: tuple[str, ...] = (), look_up_by: tuple[str, ...] = ()) -> str:
    """Write a build to a fresh folder under ``folder`` and return it.

    With ``sort_by`` every file holds a range of those columns, so readers
    skip files by their minimum and maximum.  Columns in ``look_up_by`` get a
    Bloom filter per row group, for readers that ask for single values.
    """
    path = f"{folder.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"
    laid_out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in look_up_by} | {"parquet.bloom.filter.adaptive.enabled": "true"}
    laid_out.write.mode("errorifexists").options(**filters if look_up_by else {}).parquet(path)
    return path


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType, f.metadata.get("comment")) for f in schema.fields]


def publish_build(spark: SparkSession, name: str, path: str, comment: str | None = None) -> None:
    """Let the catalogue name ``name`` stand for the files of the build at ``path``.

    Columns take their descriptions from the files.  A build with the same
    columns replaces the one before in one step; for other columns the name is
    declared anew.
    """
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name).schema) == _columns(schema):
            quoted = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # the table is external, so its files stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=comment)


def publish_bucketed(df: DataFrame, name: str, folder: str, key: str, buckets: int | None = None) -> None:
    """Store ``df`` in buckets by a hash of ``key``, sorted by it, as the table ``name``.

    Tables with equally many buckets are joined and grouped by ``key`` without
    a shuffle.  By default there are as many as the session has shuffle
    partitions, the number of tasks it would join with otherwise.  The name
    moves to the new files when all of them are written.
    """
    spark = df.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    build = uuid.uuid4().hex[:12]
    path, interim = f"{folder.rstrip('/')}/build-{build}", f"{name}_{build}"
    rows = df.repartition(count, key)  # so that each bucket is one file
    rows.write.bucketBy(count, key).sortBy(key).option("path", path).format("parquet").saveAsTable(interim)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the table is external, so its files stay
    spark.sql(f"ALTER TABLE {interim} RENAME TO {name}")


def location_of(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of a catalogue table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return details.where(F.col("col_name") == "Location").first()["data_type"]
