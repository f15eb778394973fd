"""Models trained on the bar history."""
