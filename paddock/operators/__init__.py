"""DataFrame-to-DataFrame building blocks; every one runs over all races and seasons at once."""
