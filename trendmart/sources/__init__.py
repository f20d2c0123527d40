"""Readers and writers for feeds, landed files, versioned tables, the two storage zones and SQL databases."""
