"""Jobs that create, load, modify and export tables."""
