"""DataFrame-to-DataFrame operators of the ticket pipeline."""
