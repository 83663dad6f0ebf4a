"""DataFrame-to-DataFrame transformations. They take no file paths and write no output."""
