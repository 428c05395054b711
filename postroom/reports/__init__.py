"""Reports on the message exchange, implemented as DataFrame transformations."""
