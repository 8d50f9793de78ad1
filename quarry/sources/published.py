"""Tables that readers find by name while jobs replace them.

A job writes its rows to a new folder first and then points a stored view at it.
The view changes in one step of the catalogue, so a query in any session sees all
of the earlier rows or all of the new ones. Queries that are running go on
reading the folder they began with, as earlier folders stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and let ``name`` stand for it from then on."""
    df.write.mode("errorifexists").parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.table(name)
