"""Readers for the raw tables, CSV exports, the message topic and stored outputs."""
