"""Tables stored in yearly slices, so that a load writes only the years it touches.

A version of such a table is a short list that names the folder of each year.
Years that a load leaves as they are keep the folder of an earlier version.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE = "slice_year"
LIST_FILE = "slices.json"
DATA = "slices"


def _path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def slice_list(spark: SparkSession, folder: str) -> dict | None:
    """Schema and slice folders of the table in ``folder``; None if it has no slices."""
    fs, jpath = _path(spark, f"{folder}/{LIST_FILE}")
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_slices(spark: SparkSession, root: str, listed: dict, years: Collection[int] | None = None) -> DataFrame:
    """The listed slices, or only those of ``years``."""
    wanted = None if years is None else {str(year) for year in years}
    paths = [f"{root}/{path}" for year, path in sorted(listed["slices"].items()) if wanted is None or year in wanted]
    schema = T.StructType.fromJson(listed["schema"])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_slices(
    df: DataFrame, root: str, folder: str, date_col: str, sort_by: list[str], kept: dict[str, str] | None = None
) -> None:
    """Write ``df`` to ``root/folder``, a folder per year of ``date_col``, and list them with ``kept``.

    Each year's rows are dealt to as many files as their size calls for.
    """
    spark = df.sparkSession
    dealt = df.withColumn(SLICE, F.year(date_col)).hint("rebalance", F.col(SLICE))
    dealt.sortWithinPartitions(SLICE, *sort_by).write.partitionBy(SLICE).parquet(f"{root}/{folder}/{DATA}")
    slices = dict(kept or {})
    fs, data = _path(spark, f"{root}/{folder}/{DATA}")
    for status in fs.listStatus(data):
        name = status.getPath().getName()
        if name.startswith(f"{SLICE}="):
            slices[name.partition("=")[2]] = f"{folder}/{DATA}/{name}"
    fs, target = _path(spark, f"{root}/{folder}/{LIST_FILE}")
    stream = fs.create(target, False)
    try:
        stream.write(bytearray(json.dumps({"schema": df.schema.jsonValue(), "slices": slices}).encode()))
    finally:
        stream.close()
