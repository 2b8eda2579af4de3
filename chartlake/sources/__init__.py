"""Source data readers and table storage."""
