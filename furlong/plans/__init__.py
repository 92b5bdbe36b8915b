"""Racing domain logic as DataFrame-to-DataFrame transformations; nothing in this package writes output."""
