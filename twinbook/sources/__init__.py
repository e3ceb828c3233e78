"""Inputs: landed API responses, shop rosters, warehouse tables; and sinks."""
