"""Readers for input tables and writers for persisted results."""
