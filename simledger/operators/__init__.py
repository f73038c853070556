"""Relational building blocks that Spark has no single operator for, written as DataFrame plans."""
