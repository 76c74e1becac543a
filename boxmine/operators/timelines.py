"""Sender activity timelines that stay compact even for continuously active senders.

A *span* (``key_text, first_at, last_at, n_messages``) summarizes one sender's consecutive messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs
from boxmine.operators.joins import lookup_join

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def epoch_day(timestamp: str) -> str:
    """Return SQL for the number of UTC days from the Unix epoch to ``timestamp``."""
    return f"int({_slot(timestamp, _SECONDS_PER_DAY)})"


def days_between(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return each distinct ``day`` in any row's inclusive range from ``start`` to ``end``."""
    return df.selectExpr(
        f"explode(sequence({epoch_day(start)}, {epoch_day(end)})) AS day"
    ).distinct()


def aggregate_time_slots(messages: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate ``key_text, sent_at`` into one span per sender, ``day`` and fixed time slot."""
    span_aggs = exprs(
        "min(sent_at) AS first_at", "max(sent_at) AS last_at", "count(*) AS n_messages"
    )
    time_keys = exprs(
        f"{epoch_day('sent_at')} AS day", f"{_slot('sent_at', slot_seconds)} AS slot"
    )
    return messages.groupBy("key_text", *time_keys).agg(*span_aggs).drop("slot")


def merge_bursts(
    spans: DataFrame, gap_seconds: int, group_cols: Sequence[str]
) -> DataFrame:
    """Sessionize spans by ``group_cols``, merging those at most ``gap_seconds`` apart.

    When the slot length equals the gap, a sender has at most one row per slot, regardless of volume.
    """
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY first_at, last_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    idle_micros = f"unix_micros(first_at) - unix_micros({previous_end})"
    return (
        spans.selectExpr(
            "*", f"{idle_micros} > {gap_seconds * _MICROS_PER_SECOND} AS after_pause"
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS burst")
        .groupBy(*group_cols, "burst")
        .agg(
            *exprs(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(n_messages) AS n_messages",
            )
        )
        .drop("burst")
    )


def merge_bursts_across_days(daily_bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge daily bursts across day boundaries. Only a day's first and last bursts can cross one."""
    near_day_start = f"{epoch_day(f'first_at - INTERVAL {gap_seconds} SECONDS')} < day"
    near_day_end = f"{epoch_day(f'last_at + INTERVAL {gap_seconds} SECONDS')} > day"
    merged = merge_bursts(
        daily_bursts.where(f"{near_day_start} OR {near_day_end}"),
        gap_seconds,
        ["key_text"],
    )
    return merged.unionByName(
        daily_bursts.where(f"NOT ({near_day_start} OR {near_day_end})").drop("day")
    )


def flag_followed_within(
    events: DataFrame, slots: DataFrame, window_seconds: int, output_col: str
) -> DataFrame:
    """Flag ``key_text, sent_at`` events whose sender has a message 0 to ``window_seconds`` later.

    ``slots`` must come from ``aggregate_time_slots`` with that slot length. Only the last message
    in an event's slot and the first in the next slot matter, so the range join becomes a lookup.
    """
    slot_index = _slot("first_at", window_seconds)
    slot_lookup = (
        slots.selectExpr(
            "key_text",
            f"stack(2, {slot_index}, last_at, NULL, {slot_index} - 1, NULL, first_at) AS (slot, latest, next)",
        )
        .groupBy("key_text", "slot")
        .agg(*exprs("max(latest) AS latest", "min(next) AS next"))
    )
    events_with_slot = events.selectExpr(
        "*", f"{_slot('sent_at', window_seconds)} AS slot"
    )
    delay_micros = "unix_micros(next) - unix_micros(sent_at)"
    within_window = (
        f"latest >= sent_at OR {delay_micros} <= {window_seconds * _MICROS_PER_SECOND}"
    )
    return lookup_join(
        events_with_slot, slot_lookup, ["key_text", "slot"], "left"
    ).selectExpr(*events.columns, f"({within_window}) IS TRUE AS {output_col}")


def _slot(timestamp: str, slot_seconds: int) -> str:
    epoch_micros = f"unix_micros({timestamp})"
    slot_micros = slot_seconds * _MICROS_PER_SECOND
    return f"(({epoch_micros} - pmod({epoch_micros}, {slot_micros})) DIV {slot_micros})"
