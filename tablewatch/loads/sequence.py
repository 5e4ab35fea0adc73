"""Incremental loads by monotonically increasing record id, for sources with unreliable modification timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tablewatch.loads.target import Target
from tablewatch.operators.merge import latest_per_key

WATERMARK_METADATA_KEY = "sequence_watermark"


def load_new_ids(
    target: Target, source_df: DataFrame, version_column: str
) -> DataFrame:
    """Append and return the latest version of each record whose id exceeds the target's maximum id.

    The returned rows include the load's ``old_mark`` and ``new_mark``. Existing files are not rewritten. The new
    watermark is committed together with the rows after they are written, so it can never be ahead of the data.
    """
    (key,), target_df = target.keys, target.rows()
    stored_watermark = target.table.version().notes.get(WATERMARK_METADATA_KEY)
    # Another job may have appended ids. Filtering on the stored watermark lets Parquet skip the older data.
    recent_df = (
        target_df
        if stored_watermark is None
        else target_df.filter(col(key) >= stored_watermark)
    )
    old_watermark = recent_df.agg(coalesce(F.max(key), lit(stored_watermark))).first()[
        0
    ]
    new_watermark = source_df.agg(F.max(key)).first()[0]

    appended_df = target_df.limit(0)
    if new_watermark is not None and (
        old_watermark is None or new_watermark > old_watermark
    ):
        batch_df = source_df.filter(col(key) <= new_watermark)
        batch_df = (
            batch_df
            if old_watermark is None
            else batch_df.filter(col(key) > old_watermark)
        )
        latest_df = latest_per_key(batch_df, [key], version_column).select(
            *target_df.columns
        )
        appended_df = target.table.append(
            latest_df, notes={WATERMARK_METADATA_KEY: new_watermark}
        )
    return appended_df.withColumns(
        {
            "old_mark": lit(old_watermark).cast("bigint"),
            "new_mark": lit(new_watermark).cast("bigint"),
        }
    )
