"""Column expressions. All use built-in Spark SQL functions and support code generation."""
