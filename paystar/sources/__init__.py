"""Reading raw extracts and writing warehouse tables."""
