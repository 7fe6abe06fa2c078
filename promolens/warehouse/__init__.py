"""Building, testing and updating the stored warehouse."""
