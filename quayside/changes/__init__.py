"""Change data capture (CDC) processing: current state, history and feed validation."""
