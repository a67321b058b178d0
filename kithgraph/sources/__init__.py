"""Readers and writers for text exports, reports, stored tables and scratch storage."""
