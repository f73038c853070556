"""Column expressions: all built-in Spark functions, so plans stay inside whole-stage codegen."""
