"""Writers: stored tiers (upserts as appends), text folders, JDBC tables, topics."""
