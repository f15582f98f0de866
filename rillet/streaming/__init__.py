"""Structured Streaming forms of the jobs: saved offsets and state in a checkpoint folder,
sinks that are idempotent per micro-batch, so a stop and restart counts every row once."""

from rillet.streaming import counts, enrich, gmv, hot_items, hourly, keyed, lookup, orders_table, queues, relay, sensors, stalled, table_sync, visits

__all__ = ["counts", "enrich", "gmv", "hot_items", "hourly", "keyed", "lookup", "orders_table", "queues", "relay", "sensors", "stalled", "table_sync", "visits"]
