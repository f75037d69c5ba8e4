"""Plans: whole moderation jobs composed from the operators."""
