"""Reading feeds and writing warehouse tables."""
