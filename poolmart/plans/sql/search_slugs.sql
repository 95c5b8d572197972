-- Distinct slugs ending in a version suffix.
SELECT DISTINCT slug FROM protocols WHERE regexp_matches(slug, '-v[0-9]+$')
