"""Report plans: each function takes a ``HiringTables`` bundle and returns a lazy DataFrame."""
