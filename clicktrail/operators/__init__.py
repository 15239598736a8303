"""DataFrame-to-DataFrame operators over hits, events and messages."""
