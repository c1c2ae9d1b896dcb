"""Column expressions: parsing, time, pollutant rules, weather bands and geometry."""
