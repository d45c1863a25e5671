"""Column expressions shared by the jobs: calendar parts, tests on measures,
great-circle distance and the Gaussian kernels of the forecast."""
