"""Models trained on the catalogue and the sales fact table."""
