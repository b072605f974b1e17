"""Jobs: each reads the feed tables from a folder and returns (and, where named, writes) a table."""
