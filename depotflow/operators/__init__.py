"""Relational building blocks shared by the jobs."""

from depotflow.operators.dictionaries import index_unique, last_wins, with_file_order
from depotflow.operators.keys import assign_dense_ids, bucket_of, order_bounds, order_buckets
from depotflow.operators.lookup import null_safe_join, stored
from depotflow.operators.windows import neighbour_value, running_aggregate

__all__ = [
    "assign_dense_ids", "bucket_of", "index_unique", "last_wins",
    "neighbour_value", "null_safe_join", "order_bounds", "order_buckets", "running_aggregate", "stored", "with_file_order",
]
