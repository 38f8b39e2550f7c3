"""DataFrame transformations that are independent of where inputs and outputs are stored."""
