"""Readers and writers for library data: table files, snapshots and relational databases."""
