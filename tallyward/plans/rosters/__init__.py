"""Parse incoming roster CSV files using each file's own header, and validate them."""
