"""Column expressions. All use built-in Spark functions and run without Python workers."""
