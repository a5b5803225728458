"""Readers with declared schemas, stage tables and write guards."""
