"""As-of joins that match events to the state in effect on the event date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnull, last, struct

from feedmill.operators.joins import union_by_name


def join_as_of(
    events: DataFrame, states: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Join each event to the latest state for its key on or before its ``date_col``.

    State columns are null if there is no match, and null keys never match. Both sides are unioned
    into one timeline per key, so each event matches at most one state. Reduce both to one row per
    key and date first, so that the number of dates bounds the window size for skewed keys.
    """
    payload = struct(*(name for name in states.columns if name not in (*key, date_col)))
    valid_states = states.dropna(subset=[*key, date_col]).select(
        *key, date_col, payload.alias("_state")
    )
    window = (
        Window.partitionBy(*key)
        .orderBy(date_col, isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([events, valid_states])
        .withColumn("_latest", last("_state", ignorenulls=True).over(window))
        .filter(isnull("_state"))
        .select(*events.columns, "_latest.*")
    )
