"""I/O for raw landing tables and persisted warehouse tables."""
