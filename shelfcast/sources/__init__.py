"""Declared schemas, table readers with arrival order, and landing with quarantine."""
