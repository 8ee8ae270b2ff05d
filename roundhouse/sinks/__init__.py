"""Sinks: topic folders, key-value tables, the ledger table and changelogs."""
