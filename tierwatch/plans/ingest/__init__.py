"""Ingestion of suppliers and supply records from raw extracts or by full refresh."""
