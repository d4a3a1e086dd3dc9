"""Safety analytics implemented as DataFrame transformations."""
