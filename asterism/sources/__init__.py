"""I/O for input tables, text files, published results and working folders."""
