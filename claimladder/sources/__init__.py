"""Source readers and output writers."""
