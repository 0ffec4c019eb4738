"""Column expressions: tokenizing, case folding, shift-cipher codecs, hash buckets, record parsing.

They are built from Spark's JVM-side functions only, so they stay inside
whole-stage code generation and never round-trip through Python.
"""
