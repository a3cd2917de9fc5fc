"""Lineage jobs for model dependencies and the origins of raised items."""
