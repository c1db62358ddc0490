"""DataFrame transformations that build the star schema from broker messages."""
