"""DataFrame-to-DataFrame operators: mapping, typing, merging, profiling and checks."""
