-- Protocol word and version word of each display name.
SELECT id, name,
  coalesce(string_split_regex(lower(trim(regexp_replace(name, '^\s+|\s+$', '', 'g'))), '\s+')[1], '') AS protocol,
  coalesce(string_split_regex(lower(trim(regexp_replace(name, '^\s+|\s+$', '', 'g'))), '\s+')[2], 'unknown') AS version
FROM protocols
