"""Processing of the JSON lists fetched by a process's item loader."""
