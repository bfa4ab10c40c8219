"""Data I/O: table storage, delimited text, backups and file layout."""
