"""Avro container files, written and read under a registered schema with Spark's own file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Spark's Avro file format by its class, which is there even where the module that adds the short name ``avro`` is not.
FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write(df: DataFrame, schema_text: str, path: str) -> None:
    """Write ``df``, whose columns are the fields of the record schema, as Avro files in the new folder ``path``.

    A value that the schema does not allow, such as NULL in a field without a
    null branch, fails the write.
    """
    df.write.format(FORMAT).option("avroSchema", schema_text).save(path)


def read(spark: SparkSession, path: str, schema_text: str) -> DataFrame:
    """The records of Avro files, resolved against a reader schema: fields that the files lack take their defaults."""
    return spark.read.format(FORMAT).option("avroSchema", schema_text).load(path)
