"""Readers for landed tables, topics and wanted-id scans."""
