-- Shared DuckDB macros for the reference SQL: written day, cleaned address, address digits.
CREATE OR REPLACE MACRO day_of(t) AS CASE WHEN regexp_full_match(t, '(?s)\d{4}-\d{2}-\d{2}([T ].*)?') THEN TRY_CAST(substr(t, 1, 10) AS DATE) END;
CREATE OR REPLACE MACRO clean_addr(s) AS CASE WHEN s IS NULL THEN NULL WHEN starts_with(split_part(s, '-', 1), '0x') THEN split_part(s, '-', 1) WHEN len(string_split(s, '-')) > 1 AND starts_with(split_part(s, '-', 2), '0x') THEN split_part(s, '-', 2) ELSE s END;
CREATE OR REPLACE MACRO addr_digits(s) AS CASE WHEN starts_with(clean_addr(s), '0x') THEN substr(clean_addr(s), 3) ELSE clean_addr(s) END;
CREATE OR REPLACE MACRO addr_hex(s) AS CASE WHEN s IS NOT NULL AND len(addr_digits(s)) > 0 AND regexp_full_match(addr_digits(s), '[0-9a-fA-F]+') AND len(addr_digits(s)) % 2 = 0 THEN lower(addr_digits(s)) END;
CREATE OR REPLACE MACRO not_nan(x) AS CASE WHEN isnan(x) THEN NULL ELSE x END;
