"""DataFrame-to-DataFrame operators the jobs are assembled from."""
