"""I/O for landing files, input datasets, temporary storage and warehouse tables."""
