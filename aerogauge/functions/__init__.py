"""Column expressions shared by the jobs: parsing, bands and geometry."""
