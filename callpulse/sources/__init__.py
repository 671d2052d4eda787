"""Readers of the raw inputs and readers/writers of the tables the library materializes."""

from callpulse.sources.raw import read_call_records, read_price_list, read_wa_conversations
from callpulse.sources.tables import read_table, write_partitioned

__all__ = ["read_call_records", "read_wa_conversations", "read_price_list", "read_table", "write_partitioned"]
