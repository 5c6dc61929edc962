"""Tables of the catalog, read and written by name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table_partition(rows: DataFrame, name: str, partition: str, value: str) -> None:
    """Replace the partition ``value`` of the table ``name`` (``database.table``);
    no rows clear it.

    A missing table is created with the columns of ``rows`` and the text column
    ``partition``. Its files lie in its database's folder. Other partitions found
    there are taken over, so a catalog that forgot the table gets it back.
    """
    spark = rows.sparkSession
    is_new = not spark.catalog.tableExists(name)
    if is_new:
        database, table = name.rsplit(".", 1)
        folder = spark.catalog.getDatabase(database).locationUri
        columns = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
        spark.sql(f"CREATE TABLE {name} ({columns}, `{partition}` STRING) USING parquet PARTITIONED BY (`{partition}`) "
                  f"LOCATION '{folder}/{table}'")
    columns = [c for c in spark.table(name).columns if c != partition]
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = '{value}') SELECT * FROM {{rows}}", rows=rows.select(*columns))
    if is_new:
        spark.catalog.recoverPartitions(name)
