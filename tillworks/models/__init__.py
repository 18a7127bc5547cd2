"""Models trained on the warehouse tables; the downstream consumers of the customer features."""
