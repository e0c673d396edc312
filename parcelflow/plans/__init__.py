"""Whole jobs over a data folder: every report, the backfill and the ingest."""
