"""Data quality checks for unenforced constraints: keys, nulls, references and denormalized data."""
