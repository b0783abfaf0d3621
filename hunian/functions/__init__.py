"""Column expressions that type, split and recode scraped listing text."""
