"""I/O helpers for reading inputs, publishing results and persisting intermediate data on shared storage."""
