SELECT * FROM portuguese_updates
