"""Schemas, readers and writers for tables, exports, crawl state and scratch data."""
