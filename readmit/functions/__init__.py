"""Column expressions: category rules and codebooks, ages, time parsing, keyed random draws, display text."""
