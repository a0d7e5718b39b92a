"""Readers and writers for text formats, stored tables and saved models."""
