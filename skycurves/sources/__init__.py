"""Readers and writers for the input archive, per-file outputs, band shards and stored tables."""
