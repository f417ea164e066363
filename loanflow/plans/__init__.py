"""Reports and the jobs that compute and store them."""
