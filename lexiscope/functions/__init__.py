"""Column functions: text, dates and post fields."""
