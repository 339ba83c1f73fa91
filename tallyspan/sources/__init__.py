"""Data I/O: line-delimited files, validation, quarantine, exports and output directories."""
