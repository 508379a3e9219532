"""Readers and writers: API tables, the lake layers and the warehouse."""
