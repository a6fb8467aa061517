"""As-of (point-in-time) join: match each row to the history entry in effect at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from deskmetrics.operators.ordered import previous, scan_in_order


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Add the columns of the latest ``history`` entry for the row's key with ``since <= at``.

    ``history`` must be unique on key and ``since``. Unmatched rows get nulls. Both sides are
    unioned into one timeline per key, which avoids joining each row to every entry for its key.
    """
    value_columns = [name for name in history.columns if name not in (key, since)]
    entries = history.dropna(subset=[key, since]).select(
        key,
        col(since).alias(at),
        lit(False).alias("_is_row"),
        struct(*value_columns).alias("_entry"),
    )
    tagged_rows = df.withColumn("_is_row", lit(True))
    timeline = tagged_rows.unionByName(entries, allowMissingColumns=True)
    # A hash tiebreaker lets rows with the same key and timestamp be split across tasks.
    timeline = timeline.withColumn("_tie", xxhash64(*df.columns))
    return (
        scan_in_order(
            timeline, [key], [at, "_is_row"], ["_tie"], _in_force=previous("_entry")
        )
        .filter("_is_row")
        .withColumn(at, col(at).cast(df.schema[at].dataType))
        .select(*df.columns, "_in_force.*")
    )
