"""Column expressions used by the jobs; all built-in Spark functions, so they stay in
whole-stage code generation."""
