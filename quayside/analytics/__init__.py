"""User behavior analytics over landed events."""
