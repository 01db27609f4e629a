"""Topics and Structured Streaming jobs over them.

A topic is kept as a folder of Parquet record files with the columns ``topic, partition, offset,
key, value, ts`` (Kafka's record fields as text). The same jobs run on a Kafka topic by passing a
Kafka reader; the transforms never depend on the transport.
"""

from tessera.streaming.topics import publish, publish_lines, read_topic, subscribe

__all__ = ["publish", "publish_lines", "read_topic", "subscribe"]
