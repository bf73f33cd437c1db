"""DataFrame-to-DataFrame operators; reads and writes stay at the edges."""
