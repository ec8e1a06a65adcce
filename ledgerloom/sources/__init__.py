"""Data sources and sinks: files, catalog tables, databases, shards and topics."""
