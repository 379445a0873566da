"""Raw feed scans, positional staging, and table writes with all-or-nothing publishing."""
