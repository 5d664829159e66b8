"""Named jobs: each reads the stored tables of a folder and composes operators."""
