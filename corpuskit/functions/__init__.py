"""Column functions: text cleaning, tokenizing, entity extraction and hashing.

Every function maps Columns to a Column built from Spark's own expressions, so it stays
inside the JVM (and inside whole-stage code generation where Spark supports it).
"""
