"""Writers: stored tables, HTML export and external databases."""
