"""DataFrame-to-DataFrame transformations that take no paths and write no output."""
