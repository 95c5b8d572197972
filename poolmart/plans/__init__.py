"""Plans: end-to-end jobs and one entry point per job over a landing folder."""
