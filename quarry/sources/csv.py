"""CSV files that round-trip exactly.

Spark's CSV defaults lose information: blanks around values are trimmed on
write, timestamps keep milliseconds only, and a quoted empty string reads
back as NULL. The options here keep blanks, write microseconds, quote with
doubled quotes (RFC 4180), and tell an empty string (written ``""``) from a
NULL (written as nothing).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marker for a quoted empty field while reading; mapped back to '' right after the scan.
_EMPTY = "\u0001empty\u0001"

_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 200_000) -> None:
    """Write with a header line; fields holding ',', quotes or line breaks are quoted.

    A file with line breaks inside fields can't be split, so one task reads it
    whole. ``rows_per_file`` keeps files small however much a task writes.
    """
    df.write.mode(mode).options(**_COMMON).option("maxRecordsPerFile", rows_per_file).csv(path)


def write_csv_by_key(df: DataFrame, path: str, key: str, order: Sequence[str]) -> None:
    """Write the rows of each ``key`` as one CSV file with a header, in ``order``, all in the new folder ``path``.

    There can be very many keys. Spark's own writer makes a folder for each and is
    slower with them, so each task writes its sorted lines itself. A file gets its name once it is complete, also when a task runs twice.
    """
    from pyarrow import fs
    uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and "://" not in path else path
    store, folder = fs.FileSystem.from_uri(uri)
    store.create_dir(folder, recursive=True)
    header = (",".join('"' + c.replace('"', '""') + '"' for c in df.columns) + "\n").encode("utf-8")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(uri)
        part = f"{folder}/_{uuid.uuid4().hex}"
        name = out = None
        files = 0
        for pdf in batches:
            for of, lines in pdf.groupby("name", sort=False)["line"]:
                if of != name:
                    if out:
                        out.close()
                        store.move(part, f"{folder}/{name}.csv")
                    name, out = of, store.open_output_stream(part)
                    out.write(header)
                    files += 1
                out.write(("\n".join(lines) + "\n").encode("utf-8"))
        if out:
            out.close()
            store.move(part, f"{folder}/{name}.csv")
        yield pd.DataFrame({"files": [files]})

    lines = df.repartition(key).sortWithinPartitions(key, *order).select(
        F.md5(F.to_json(F.struct(key))).alias("name"), F.to_csv(F.struct(*df.columns), _COMMON).alias("line"))
    lines.mapInPandas(write, "files long").agg(F.sum("files")).collect()


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema (no inference pass).

    ``multiline`` allows quoted line breaks inside fields; files are then read
    whole by one task each. Without it large files are split across tasks.
    """
    df = (spark.read.schema(schema).options(**_COMMON).option("multiLine", str(multiline).lower())
          .option("emptyValue", _EMPTY).csv(path))
    return restore_empty(df)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, date_format: str = "M/d/yyyy",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Typed read of a plain CSV export: declared schema, dates in ``date_format``, only ``columns``.

    The projection reaches the scan, so unlisted columns are never parsed.
    ``M/d/yyyy`` reads both '1/5/2024' and '01/05/2024'.
    """
    df = (spark.read.schema(schema).option("header", "true").option("escape", '"')
          .option("dateFormat", date_format).csv(path))
    return df.select(*columns) if columns else df


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the empty-field marker back into ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str],
                  null_tokens: Sequence[str] = ("n/a", "N/A", "TBD", "")) -> DataFrame:
    """Read every column as text and turn fields exactly equal to a token into NULL.

    ``nullValue`` accepts a single token, so the tokens are applied as one
    projection after the scan.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    df = read_csv(spark, path, schema)
    tokens = list(null_tokens)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in columns])


def with_row_in_file(df: DataFrame, name: str = "row_in_file", last: int | None = None) -> DataFrame:
    """Number the data rows of each file 1.. in file order, without gathering a file in one task.

    A file may be read in several splits. Within a split, rows arrive in file
    order and ``monotonically_increasing_id`` rises by one per row; a small
    per-split table (first id, row count, and the rows of the file's earlier
    splits) turns that into a position within the file.

    With ``last`` only rows up to that position are returned. Then the files are
    read once, as each task passes on no more than that many rows of a file.
    """
    scan = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mid"))
    if last is not None:
        place = F.row_number().over(Window.partitionBy("_file").orderBy("_block", "_mid"))
        return scan.withColumn(name, place).filter(F.col(name) <= last).drop("_file", "_block", "_mid")
    splits = scan.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    # One row per file split: the window holds a file's splits only.
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = scan.join(splits.select("_file", "_block", "_first", "_before"), ["_file", "_block"])
    return out.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_file", "_block", "_mid", "_first", "_before")
