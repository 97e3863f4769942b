"""Column expressions: lenient numbers, epoch-aligned time arithmetic, JSON text."""
