"""Jobs that load source text files into typed tables and export tables as text."""
