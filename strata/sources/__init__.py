"""Sources and sinks: raw feeds (files or a broker), JSON decoding, table
writes (overwrite, partitions, keyed upsert) and JSON messages."""
