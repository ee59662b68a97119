"""Readers and writers for input tables, export files, the billing table and the alert outbox."""
