"""The analyses: one function per result table, taking (spark, base folder)."""
