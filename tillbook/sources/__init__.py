"""Reading and writing files: input tables, JSON documents and scratch space."""
