"""Column builders: pure Spark SQL expressions, evaluated inside whole-stage codegen."""
