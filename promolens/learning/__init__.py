"""Machine learning models trained on historical campaigns and purchases."""
