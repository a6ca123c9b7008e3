"""Landing jobs: read a source, standardize it, write it, and track each run."""
