"""DataFrame -> DataFrame operators: messages, statistics, tiers, roll-ups, quality."""
