"""DataFrame transformations that clean, join, audit and aggregate order data."""
