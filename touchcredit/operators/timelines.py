"""What came before each event of a visitor, however many events the visitor has.

A window over ``user_id`` sorts all events of a visitor in one task, and the
placeholder visitor holds a large share of all sessions. Here events are range
partitioned by visitor and time, so a long history spans several *pieces*. Windows
run within a piece; a table with one row per visitor and piece carries what they
need from piece to piece. Most visitors lie in a single piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

ORDER = ["user_id", "at", "is_order", "id"]


def visitor_events(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Sessions and orders as one timeline, each with what came before it.

    ``sessions`` has user_id, event_ts, session_id and channel_name (not null),
    ``conversions`` user_id, conv_ts, conv_id and revenue; a session comes before an
    order of the same time. Adds ``previous_channel`` (of the latest session before,
    null if there is none), ``after_order`` (the event just before is an order) and
    ``orders_left`` (the visitor's orders from here on).
    """
    visits = sessions.select("user_id", F.col("event_ts").alias("at"), F.lit(0).alias("is_order"), F.col("session_id").alias("id"), "channel_name")
    orders = conversions.select("user_id", F.col("conv_ts").alias("at"), F.lit(1).alias("is_order"), F.col("conv_id").alias("id"), "revenue")
    events = visits.unionByName(orders, allowMissingColumns=True).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    events = stored(events.withColumns({"piece": F.spark_partition_id(), "no": F.monotonically_increasing_id()}), "visitor-events")

    own = ["user_id", "piece"]
    before = Window.partitionBy(*own).orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    here = events.select(
        "*",
        F.last("channel_name", ignorenulls=True).over(before).alias("here_channel"),
        F.last("is_order").over(before).alias("here_order"),
        F.coalesce(F.sum("is_order").over(before), F.lit(0)).alias("here_orders"),
    )
    pieces = events.groupBy(*own).agg(
        F.sum("is_order").alias("orders"),
        F.max_by("channel_name", F.when(F.col("is_order") == 0, F.col("no"))).alias("last_channel"),
        F.max_by("is_order", "no").alias("last_order"),
    )
    earlier = Window.partitionBy("user_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(
        *own,
        F.last("last_channel", ignorenulls=True).over(earlier).alias("carried_channel"),
        F.last("last_order").over(earlier).alias("carried_order"),
        (F.sum("orders").over(Window.partitionBy("user_id")) - F.coalesce(F.sum("orders").over(earlier), F.lit(0))).alias("orders_from_piece"),
    )
    return here.join(carried, own).select(
        *ORDER,
        "channel_name",
        "revenue",
        F.coalesce("here_channel", "carried_channel").alias("previous_channel"),
        (F.coalesce("here_order", "carried_order", F.lit(0)) == 1).alias("after_order"),
        (F.col("orders_from_piece") - F.col("here_orders")).alias("orders_left"),
    )
