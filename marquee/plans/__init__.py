"""Report plans: compositions of operators over the warehouse tables or export lines."""
