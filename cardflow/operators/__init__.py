"""DataFrame transforms, from general building blocks to authorization and settlement."""
