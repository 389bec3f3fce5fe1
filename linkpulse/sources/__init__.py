"""Table and stream sources."""

from linkpulse.sources.tables import (
    read_board_updates,
    read_embed_replies,
    read_feed,
    read_redirects,
    read_relay,
    read_table,
    table_path,
)

__all__ = [
    "read_board_updates",
    "read_embed_replies",
    "read_feed",
    "read_redirects",
    "read_relay",
    "read_table",
    "table_path",
]
