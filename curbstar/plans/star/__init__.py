"""Tables of the natural-key star schema."""
