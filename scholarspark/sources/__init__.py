"""Readers and writers: input tables, the archive, the dictionary file and the warehouse."""
