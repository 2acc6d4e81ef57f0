"""Row-level column expressions that do not require a shuffle."""
