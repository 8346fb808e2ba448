"""Type casting and profiling for the film catalog."""
