"""DataFrame transformations that are independent of table names and write no output."""
