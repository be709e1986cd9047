"""I/O utilities for reading source files and for storing and publishing tables."""
