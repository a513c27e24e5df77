"""Reusable query patterns that keep work evenly distributed when groups are large or skewed."""
