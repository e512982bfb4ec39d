"""Readers of landed tables (batch and stream) and vendor-payload normalizers."""

from tidemark.sources.landing import read_landing_json, read_table, stream_table

__all__ = ["read_table", "read_landing_json", "stream_table"]
