"""Readers for the order feeds, the profile change log and the profile text exports."""

from tidemark.sources.tables import (
    ORDER_SCHEMA,
    PROFILE_BATCH_SCHEMA,
    USER_VERSION_SCHEMA,
    order_feeds,
    read_orders,
    read_profile_batches,
    read_user_versions,
    table_path,
)
from tidemark.sources.streams import stream_table

__all__ = [
    "ORDER_SCHEMA",
    "PROFILE_BATCH_SCHEMA",
    "USER_VERSION_SCHEMA",
    "order_feeds",
    "read_orders",
    "read_profile_batches",
    "read_user_versions",
    "stream_table",
    "table_path",
]
