"""Business rules, implemented as DataFrame transformations."""
