"""Readers: published tables, layer snapshots, key-list files and the keyed fetch."""
