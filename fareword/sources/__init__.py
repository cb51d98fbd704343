"""I/O utilities: files, SQL views, replaceable output tables and shared scratch space."""
