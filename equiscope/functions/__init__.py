"""Column-expression builders: census cell arithmetic, file-name provenance, labels."""
