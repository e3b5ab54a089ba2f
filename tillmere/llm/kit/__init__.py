"""Shared corpus utilities: executor-side array and text primitives, packed shuffles, file I/O and sampling."""
