"""Input table schemas, job output directories, and image file I/O."""
