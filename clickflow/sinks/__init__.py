"""Writers for result tables, text folders and relational stores."""
