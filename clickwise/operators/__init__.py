"""DataFrame-to-DataFrame operators of the click and bidding jobs."""
