"""Models trained on the archive: engagement prediction, view forecasting and title clustering."""
