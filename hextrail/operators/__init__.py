"""DataFrame transformations shared by the jobs, streams and plans."""
