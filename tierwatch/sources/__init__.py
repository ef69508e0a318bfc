"""Data I/O: explicit schemas, raw formats, output tables and scratch storage."""
