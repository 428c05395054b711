"""DataFrame transformations that implement the message exchange rules, and their shared utilities."""
