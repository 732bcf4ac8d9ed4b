"""DataFrame-in, DataFrame-out operators over the lab tables."""
