"""Readers at the edge of every job: raw tables, text folders, Kafka topics."""
