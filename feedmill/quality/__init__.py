"""Data quality reports on feed issues and how cleaning handled them."""
