"""Models trained on the pings. Models and their evaluation metrics are saved to a given store."""
