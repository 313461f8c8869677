"""DataFrame transformations that implement the logistics model."""
