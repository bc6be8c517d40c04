"""Jobs that write output: the weekly builds, the database mirror, exports and history tables."""
