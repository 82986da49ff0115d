"""Trending-video ingestion: landing, windowed ingest, category lookup, typed table and reports."""
