"""As-of (point-in-time) join of events to the version in effect at event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from reelmart.operators.running import max_before, with_running_columns


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_order: Sequence[str],
    version_order: Sequence[str],
    into: str,
    range_rows: int | None = None,
) -> DataFrame:
    """Join each event to its key's latest version at or before event time, as the struct `into`.

    `event_order` and `version_order` each name a time column and a numeric tie-breaker. Null keys
    and times never match. Events and versions are unioned into one timeline, which avoids join
    fan-out regardless of how many events and versions share a key.
    """
    event_time, event_tie_breaker = event_order
    version_time, version_tie_breaker = version_order
    attributes = [
        name for name in versions.columns if name not in (key, *version_order)
    ]

    timeline = versions.where(
        col(key).isNotNull() & col(version_time).isNotNull()
    ).select(
        key,
        col(version_time).alias(event_time),
        col(version_tie_breaker).alias(event_tie_breaker),
        lit(False).alias("_is_event"),
        struct(*version_order, *attributes).alias("_version"),
    )
    timeline = timeline.unionByName(
        events.withColumn("_is_event", lit(True)), allowMissingColumns=True
    )
    matched = with_running_columns(
        timeline,
        group_by=[key],
        order_by=[event_time, "_is_event", event_tie_breaker],
        columns={into: max_before(col("_version"))},
        range_rows=range_rows,
    )
    return matched.where("_is_event").select(*events.columns, into)
