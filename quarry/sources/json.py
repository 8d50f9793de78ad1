"""JSON documents: arrays of records, keyed documents and newline-delimited records.

One JSON document cannot be written in parallel, so a table becomes several
documents, one per bounded shard of rows; together they hold every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
              "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}


def record_json(cols: Sequence[str]) -> Column:
    """A row as one JSON object; NULL values are written as null, never dropped."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTS)


def write_record_arrays(df: DataFrame, path: str, rows_per_document: int = 50_000,
                        mode: str = "errorifexists") -> None:
    """Write the table as JSON documents, each an array of record objects.

    Rows are dealt into ``ceil(rows / rows_per_document)`` shards by a hash of
    the whole row; each shard's array is built by one aggregate and written as
    one text line (a document) of its own file.
    """
    n = df.count()
    shards = max(1, -(-n // rows_per_document))
    objs = df.select(F.pmod(F.xxhash64(*df.columns), F.lit(shards)).alias("_shard"),
                     record_json(df.columns).alias("_obj"))
    docs = objs.groupBy("_shard").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("_obj"), ","), F.lit("]")).alias("value"))
    docs.repartition(shards, "_shard").select("value").write.mode(mode).text(path)


def read_record_arrays(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read array-of-records documents back, one row per record."""
    return (spark.read.schema(schema).option("multiLine", "true").options(**_JSON_OPTS)
            .json(path))


def keyed_document(df: DataFrame, key: str, orient: str) -> DataFrame:
    """One row holding the whole table as a keyed JSON document.

    ``orient='index'``: {key: {column: value}}. ``orient='columns'``:
    {column: {key: value}}. One document is one value, built in one task, so
    this suits lookup tables; ``write_record_arrays`` is for tables that grow.
    """
    others = [c for c in df.columns if c != key]
    if orient == "index":
        m = F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct(*others))))
        return df.agg(F.to_json(m, _JSON_OPTS).alias("document"))
    if orient == "columns":
        text = [F.col(c).cast("string") if dict(df.dtypes)[c] != "date"
                else F.date_format(c, "yyyy-MM-dd") for c in others]
        inner = [F.map_from_entries(F.collect_list(F.struct(F.col(key), t))) for t in text]
        m = F.map_from_arrays(F.array(*[F.lit(c) for c in others]), F.array(*inner))
        return df.agg(F.to_json(m, _JSON_OPTS).alias("document"))
    raise ValueError(f"unknown orient {orient!r}")


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line, microsecond timestamps."""
    df.write.mode(mode).options(**_JSON_OPTS).json(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**_JSON_OPTS).json(path)
