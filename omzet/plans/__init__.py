"""Ready-to-run jobs over a folder of exports: read, compute, and write where asked."""
