"""Structured Streaming jobs that consume the bronze zone.

Each `follow_*` function starts a query and returns it. Without `every` the query processes all available
files and stops; with it, the query polls for new files at that trigger interval.

Late data is always included, as it would be in a full rebuild, so no stream has a watermark. State is
therefore kept in Parquet tables, rather than in a state store that could never evict anything.
Each micro-batch appends its changes to those tables, and the stream compacts them periodically.
Files are assumed to be immutable once they have landed.
"""
