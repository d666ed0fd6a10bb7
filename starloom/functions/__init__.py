"""Column expressions shared by the cleansing rules and the reports."""
