"""Column-expression builders. Each returns a pyspark Column made only of built-in functions,
so whole-stage code generation covers it and no Python runs per row."""
