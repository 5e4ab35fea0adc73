"""Intermediate tables, materialized to shared storage so that losing an executor only reruns its active tasks.

Materializing both sides of a join also lets adaptive query execution split skewed keys, which it cannot do for a
side that was just aggregated by the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from tablewatch.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20


def materialize_lookup(rows: DataFrame, stage_name: str) -> DataFrame:
    """Materialize the small side of a join whose other side is expensive to shuffle, such as full document text.

    It is broadcast if its size as JSON is at most ``BROADCAST_BYTES``, and shuffled otherwise.
    """
    lookup_df = materialize(rows, stage_name)
    (size_bytes,) = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(lookup_df) if (size_bytes or 0) <= BROADCAST_BYTES else lookup_df
