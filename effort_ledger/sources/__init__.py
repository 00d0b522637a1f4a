"""Reading the incoming and stored tables, and writing the tables the jobs produce."""
