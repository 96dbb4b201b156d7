"""Storage layout of the value table for large installations.

Reports always filter the value table on one data element and a range of
``lastupdated``.  Stored partitioned by ``dataelementid`` and sorted by
``lastupdated`` inside each partition, those filters skip whole folders (partition
pruning) and most row groups (Parquet min/max statistics), so a yearly report reads
roughly one element-year of files instead of the whole table.  Readers need no
change: the declared schema still reads the folder, and the same predicates prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.schemas import TRACKEDENTITYDATAVALUE


def write_value_layout(values: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write the value table partitioned by element and sorted by last update.

    Rows are range-partitioned on (dataelementid, lastupdated) into about ``files``
    slices of equal size (default: the session's shuffle partitions), so each output
    file covers one element and a narrow time span; an element holding a third of
    all rows simply spans more slices.  Returns the stored table read with the
    declared schema.  The folder at ``path`` is replaced.
    """
    spark = values.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = values.repartitionByRange(
        files, F.col("dataelementid"), F.col("lastupdated").asc_nulls_first()
    ).sortWithinPartitions("dataelementid", F.col("lastupdated").asc_nulls_first())
    laid_out.write.mode("overwrite").partitionBy("dataelementid").parquet(path)
    return read_value_layout(spark, path)


def read_value_layout(spark: SparkSession, path: str) -> DataFrame:
    """The value table stored by :func:`write_value_layout`, columns in declared order."""
    return spark.read.schema(TRACKEDENTITYDATAVALUE).parquet(path).select(*TRACKEDENTITYDATAVALUE.fieldNames())
