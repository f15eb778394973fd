"""Business rules for the bar history, expressed as DataFrame transformations."""
