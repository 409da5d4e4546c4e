"""Jobs that read a source and update warehouse tables. Each is safe to interrupt and rerun."""
