"""DataFrame-to-DataFrame operators over the stored round and item tables."""
