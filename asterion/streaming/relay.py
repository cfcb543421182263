"""Continuous relay of station files to the raw topic.

Each line that holds a record with an object id becomes one message; the others are reported
with their path and line number.  Messages and report are separate queries with a checkpoint
each, so a stop between triggers loses nothing and sends nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from asterion.operators.rows import keep_where
from asterion.sources.feed import LINE_KEYS, judge_lines
from asterion.sources.kafka import RAW_TOPIC, to_messages

# A line with one of these faults isn't a record that can be sent; others are for the receiver to judge.
UNSENDABLE = ["malformed_json", "missing_id"]


def split_sendable(lines: DataFrame, topic: str = RAW_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(messages, skipped lines with their reason) for a batch or stream of file lines."""
    judged = judge_lines(lines)
    unsendable = F.coalesce(F.col("reason").isin(*UNSENDABLE), F.lit(False))
    return (keep_where(judged, ~unsendable).select(*to_messages(F.col("cleaned"), topic)),
            keep_where(judged, unsendable).select(*LINE_KEYS, "reason", "line"))


def start_relay(messages: DataFrame, skipped: DataFrame, report: str, checkpoints: str, servers: str | None = None,
                outbox: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Send messages to the brokers of ``servers``, or write them to the folder ``outbox``, and report skipped lines."""
    def writer(df: DataFrame, name: str):
        return df.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoints}/{name}") \
            .trigger(**(trigger or {"availableNow": True}))

    sent = writer(messages, "messages")
    sent = sent.format("kafka").option("kafka.bootstrap.servers", servers) if servers else sent.format("parquet").option("path", outbox)
    return [sent.start(), writer(skipped, "skipped").format("parquet").option("path", report).start()]
