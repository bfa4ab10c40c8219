"""Jobs that modify tables while enforcing their defaults, keys and referential actions."""
