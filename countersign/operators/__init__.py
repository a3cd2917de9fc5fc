"""General-purpose DataFrame transformations that tolerate key skew."""
