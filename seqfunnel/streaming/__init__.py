"""Jobs that follow the export as it streams in, shard by shard."""
