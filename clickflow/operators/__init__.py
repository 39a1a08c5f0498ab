"""``DataFrame -> DataFrame`` operators for categories, sessions, products, ads, text, preparation and numbers."""
