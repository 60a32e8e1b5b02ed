"""Read warehouse tables and write results."""
