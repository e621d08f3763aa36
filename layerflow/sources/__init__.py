"""Read files, archived lines and messages into DataFrames."""
