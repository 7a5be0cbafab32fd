"""Read and validate market configuration files. See the README for the supported keys."""
