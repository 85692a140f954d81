"""Composed jobs: the raw load, mart rebuilds, quality gate, publishing and
the report service, plus one function per named query."""
