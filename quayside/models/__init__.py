"""Models trained on landed events and topic traffic."""
