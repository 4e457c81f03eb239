lambda bytes: coalesce(
    json_valid(try(decode(bytes)))
    AND NOT regexp_matches(regexp_replace(try(decode(bytes)), '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
    false)
