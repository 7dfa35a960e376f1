"""Salt skewed keys so that rows are distributed evenly across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from fleetsight.sources.workspace import stage

SALT = "salt"
_MAX_UNSALTED_ROWS = 8


def salt_skewed_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add a `SALT` column that is unique for each row of a skewed key, and null for other rows.

    Hashing cannot separate identical rows, so salts are assigned in arrival order. They are staged
    to shared storage so that a retried task partitions the rows the same way. Skew detection reads
    only `key_columns` and treats null as a regular value.
    """
    hashed_rows = df.withColumn(SALT, xxhash64(*key_columns))
    skewed_keys = stage(
        hashed_rows.groupBy(SALT).count().filter(col("count") > _MAX_UNSALTED_ROWS)
    )
    null_salt = lit(None).cast("bigint")
    if skewed_keys.isEmpty():
        return df.withColumn(SALT, null_salt)
    unskewed_rows = hashed_rows.join(skewed_keys, SALT, "left_anti").withColumn(
        SALT, null_salt
    )
    skewed_rows = hashed_rows.join(skewed_keys, SALT, "left_semi")
    return unskewed_rows.union(
        stage(skewed_rows.withColumn(SALT, monotonically_increasing_id()))
    )
