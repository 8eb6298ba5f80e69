"""Credit by removal effect: how many orders would be lost without a channel.

Each journey is a path of channels that ends in an order; the sessions of a
visitor that led to no order are a path that ends in nothing. Steps between
channels are counted over all paths and read as the chances of a Markov chain. A
channel's *removal effect* is the share of the chance to reach an order that is
lost when every path stops on entering the channel. Orders and revenue are shared
in proportion to these effects.

A visitor's journeys all begin at the first session, so each is a prefix of the
same timeline. A step into a session is therefore made by as many journeys as
there are orders from that session on, and the steps are counted from one row per
session; journeys are never laid out.

The counts have one row per pair of neighbouring channels, a size set by the list
of channels and not by the traffic, so the chain is solved on the driver: one matrix
inverse gives the effects of all channels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import stable_sum
from touchcredit.operators.timelines import visitor_events
from touchcredit.sources.tables import stored


def path_steps(events: DataFrame) -> DataFrame:
    """(origin, target, ending, n, revenue): how often paths step from one channel to the next.

    A null origin is the start of a path. ``ending`` is 'order' or 'none' where a
    path ends instead of entering a channel.
    """
    session = F.col("is_order") == 0
    converts = F.col("orders_left") > 0
    starts = ~converts & F.col("after_order")  # the first session after the last order
    inner = events.where(session).select(
        F.when(~starts, F.col("previous_channel")).alias("origin"),
        F.col("channel_name").alias("target"),
        F.lit(None).cast("string").alias("ending"),
        F.when(converts, F.col("orders_left")).otherwise(1).alias("n"),
        F.lit(None).cast("double").alias("revenue"),
    )
    ordered = events.where(~session & F.col("previous_channel").isNotNull()).select(
        F.col("previous_channel").alias("origin"), F.lit(None).cast("string"), F.lit("order"), F.lit(1), "revenue"
    )
    last = events.groupBy("user_id").agg(F.max_by("channel_name", F.struct("at", "is_order", "id")).alias("origin"))
    lost = last.where("origin is not null").select("origin", F.lit(None).cast("string"), F.lit("none"), F.lit(1), F.lit(None).cast("double"))
    steps = inner.union(ordered).union(lost)
    return steps.groupBy("origin", "target", "ending").agg(F.sum("n").alias("n"), stable_sum("revenue").alias("revenue"))


def removal_effects(steps: list[tuple[str | None, str | None, str | None, int]]) -> dict[str, float]:
    """The removal effect of each channel from counted (origin, target, ending, n); none without orders."""
    channels = sorted({c for origin, target, _, _ in steps for c in (origin, target) if c is not None})
    at = {c: i for i, c in enumerate(channels)}
    start, between, ordered, total = np.zeros(len(at)), np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for origin, target, ending, n in steps:
        if origin is None:
            start[at[target]] += n
            continue
        total[at[origin]] += n
        if ending == "order":
            ordered[at[origin]] += n
        elif target is not None:
            between[at[origin], at[target]] += n
    if not ordered.any():
        return {}
    visits = np.linalg.inv(np.eye(len(at)) - between / total[:, None])  # visits to b on a path from a
    reached = start / start.sum() @ visits / np.diag(visits)  # chance of ever entering a channel
    wins = visits @ (ordered / total)  # chance of an order from a channel on
    return dict(zip(channels, (reached * wins / (start / start.sum() @ wins)).tolist()))


def markov_attribution(sessions_clean: DataFrame, conversions_clean: DataFrame) -> DataFrame:
    """(channel_name, removal_effect, orders, revenue) of every channel; no rows without orders."""
    events = visitor_events(sessions_clean.where(F.col("channel_name").isNotNull()), conversions_clean)
    steps = stored(path_steps(events), "path-steps").collect()
    effects = removal_effects([s[:4] for s in steps])
    total = sum(effects.values())
    orders = sum(s.n for s in steps if s.ending == "order")
    revenue = float(sum(s.revenue for s in steps if s.revenue is not None))
    rows = [(channel, effect, orders * effect / total, revenue * effect / total) for channel, effect in effects.items()]
    return sessions_clean.sparkSession.createDataFrame(rows, "channel_name string, removal_effect double, orders double, revenue double")
