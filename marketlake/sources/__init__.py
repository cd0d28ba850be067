"""Readers for landed price files, stored tables and provider payloads."""

from marketlake.sources.tables import Tables, raw_bar_scan, ticker_lookup

__all__ = ["Tables", "raw_bar_scan", "ticker_lookup"]
