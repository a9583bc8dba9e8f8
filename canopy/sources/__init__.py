"""Readers of the delivered sheets and lookup lists, and the table store."""
