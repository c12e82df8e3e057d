"""Readers and writers: declared table contracts, result CSV, published snapshots."""
