"""Queue messages: redelivered copies and messages that carry several lines.

A message is identified by ``(topic, kafka_partition, kafka_offset)`` and a
redelivered copy is an identical row. Jobs that aggregate parse first and drop
copies on the narrow parsed rows (``distinct_lines``), so the shuffle that
removes copies carries a few columns instead of whole message texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.sources.tables import MESSAGE_KEY

LINE_KEY = MESSAGE_KEY + ["line_no"]
# Whole messages meet in tasks of about this many, however many there are.
MESSAGES_PER_TASK = 100_000


def task_count(messages: int) -> int:
    """How many tasks share this many whole messages."""
    return max(1, -(-messages // MESSAGES_PER_TASK))


def dedup_messages(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per message; any copy gives the same row.

    Messages are dealt out by key to ``tasks`` tasks. By default their number follows
    from the number of messages, so that a task's memory does not grow with the table.

    Copies are identical rows, so ``distinct`` keeps one per key; it plans as
    a hash aggregate, where ``dropDuplicates`` on a key with text columns
    needs a sort-based one.
    """
    return messages.repartition(tasks or task_count(messages.count()), *MESSAGE_KEY).distinct()


def message_lines(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of every message, copies not yet removed.

    Trailing newlines are dropped, then the value is split on ``\\n`` keeping
    inner empty lines; ``line_no`` counts from 0. A null value has no lines.
    ``keep`` names message columns to carry beside the key.
    """
    keep = keep or []
    value = F.col("value")
    body = F.when(value.endswith("\n"), F.regexp_replace(value, r"\n+\z", "")).otherwise(value)
    return (messages
            .where(F.col("value").isNotNull())
            .select(*MESSAGE_KEY, *keep, F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("int")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop the rows that came from redelivered copies of a message.

    Grouping by the line key only (not by every column) matters: a later
    filter on a parsed column cannot be pushed below this aggregate, where it
    would repeat the parse.
    """
    return lines.dropDuplicates(LINE_KEY)


def split_messages(messages: DataFrame) -> DataFrame:
    """Every line of every distinct message with its place in the message."""
    return distinct_lines(message_lines(messages)).select(*LINE_KEY, "line")
