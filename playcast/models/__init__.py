"""Tree classifiers: fitting, tuning, scoring and inspection."""
