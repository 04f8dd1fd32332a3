"""Readers, decoders and writers for feeds, point files and tile stores."""
