"""Table operators: deduplication, gap detection and filling, ranges, samples."""
