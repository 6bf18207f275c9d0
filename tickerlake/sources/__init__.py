"""Declared schemas and readers, versioned table storage, catalog and
exchange-rate scans, and the parallel vendor fetcher."""
