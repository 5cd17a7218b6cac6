"""DataFrame -> DataFrame building blocks; the same functions serve batch and
streaming inputs wherever the operation allows it."""
