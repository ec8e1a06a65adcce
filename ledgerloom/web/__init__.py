"""Web traffic: server logs and streaming clickstream metrics."""
