"""Text corpus preprocessing for language model training. Not used by the rest of the library."""
