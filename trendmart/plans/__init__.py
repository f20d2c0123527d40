"""Warehouse tables, views and reports, composed from the operators."""
