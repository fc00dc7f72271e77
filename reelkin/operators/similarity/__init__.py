"""User-user and movie-movie similarity search, using the Jaccard similarity of rating histories."""
