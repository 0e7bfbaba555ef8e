"""Whole jobs composed from the operators: curation, the files-to-files job,
the export splitter and the daily incremental runs."""
