"""Readers and writers: Parquet tables, CSV exports, catalogue exports, manifests."""
