"""Reading warehouse tables and writing results."""
