"""Source readers. Each returns a DataFrame with the source's original column names."""
