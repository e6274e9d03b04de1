"""Writers that publish whole datasets."""

from depotflow.sinks.keyed_table import KeyedTable
from depotflow.sinks.releases import Release, compare_tables, read_release, releases
from depotflow.sinks.writers import (
    publish_tables,
    write_csv,
    write_json,
    write_parquet,
    write_partitioned,
)

__all__ = ["KeyedTable", "Release", "compare_tables", "publish_tables", "read_release", "releases", "write_csv", "write_json", "write_parquet", "write_partitioned"]
