"""Command line: profile every column of a table read as text.

    python -m quarry.plans.profile_cli PATH [--format parquet|csv] [--out FOLDER]

Prints one report row per column (and writes them as Parquet with --out).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import column_profile


def read_as_text(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Every column as text: CSV without type inference, other formats cast to string."""
    if fmt == "csv":
        return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def profile_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return column_profile(read_as_text(spark, path, fmt)).orderBy("position")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Profile every column of a table read as text.")
    parser.add_argument("path")
    parser.add_argument("--format", default=None, help="parquet (default) or csv; guessed from the path")
    parser.add_argument("--out", default=None, help="also write the report here as Parquet")
    args = parser.parse_args(argv)
    fmt = args.format or ("csv" if args.path.lower().endswith(".csv") else "parquet")
    from quarry.session import build_session
    spark = build_session()
    report = profile_path(spark, args.path, fmt)
    if args.out:
        report.write.mode("errorifexists").parquet(args.out)
    for row in report.collect():
        print(" | ".join(f"{k}={v}" for k, v in row.asDict().items()))


if __name__ == "__main__":
    main()
