"""Reading and writing: input tables, the raw lake, API extracts, topics, buffer files, warehouses."""
