"""End-to-end jobs composed from the operators: read, validate, compute, write."""
