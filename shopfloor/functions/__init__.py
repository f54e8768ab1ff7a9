"""Column expressions shared by every job: text cleaning, dates and measures."""
