"""DataFrame transformations. ``lines`` always refers to the ten-column order-line table."""
