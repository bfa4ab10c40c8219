"""Table schemas: the definition classes in `model`, plus one module per database."""
