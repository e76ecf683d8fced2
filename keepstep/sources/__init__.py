"""Readers and writers for Parquet tables, landing files and scratch storage."""
