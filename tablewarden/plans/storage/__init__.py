"""Jobs for table backup, migration, format conversion and storage layout."""
