"""Column expressions, and the few NumPy routines that run inside Spark tasks."""
